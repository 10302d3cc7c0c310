"""Test that the task count scales with log size, keeping per-task memory usage constant."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from boothlog.catalog import discover_queries
from boothlog.models import manual_release
from boothlog.operators import units
from boothlog.operators.joins import null_safe_join
from boothlog.plans.votes.derived import derive_votes
from boothlog.session import TASK_ROWS_SETTING, shuffle_partitions
from tests.comparison import (
    assert_matches_reference_sql,
    assert_same_rows,
    collect_sorted_rows,
)
from tests.made_up import (
    header,
    make_log_rows,
    create_df,
    make_vote_events,
    write_tables,
)

QUERIES = discover_queries()
VOTES_PER_LOG = 4
LOGS_PER_TASK = 10
LINES_PER_LOG = len(header()) + VOTES_PER_LOG * len(make_vote_events(0))


@pytest.fixture(params=[50, 200])
def logs(request):
    return request.param


@pytest.fixture
def tables(logs, tmp_path, configure):
    """Write synthetic logs of equal length, one per section and round."""
    configure(TASK_ROWS_SETTING, LOGS_PER_TASK * LINES_PER_LOG)
    vote_events = [
        event for n in range(VOTES_PER_LOG) for event in make_vote_events(100 * n)
    ]
    rows = []
    for log_index in range(logs):
        turno = str(1 + log_index % 2)
        secao = str(log_index // 2)
        rows += make_log_rows(
            [*header(turno, secao=secao), *vote_events], f"{turno}_AA/{secao}.csv"
        )
    return write_tables(tmp_path, terminal_log=rows)


def test_null_profile_repartitions_before_aggregating(spark, tables, logs, capsys):
    profile_df = QUERIES["log_null_profile"](spark, tables)
    profile_df.explain()
    pre_aggregation_plan = capsys.readouterr().out.rpartition("Aggregate")[2]
    assert re.search(
        rf"hashpartitioning\(\S+ {logs // LOGS_PER_TASK}\)", pre_aggregation_plan
    )
    assert assert_matches_reference_sql(profile_df, tables, "log_null_profile") == 12


def get_max_logs_per_task(df):
    task_logs_df = df.select(
        spark_partition_id().alias("task"), "log_file_name"
    ).distinct()
    return max(
        count for _, count in collect_sorted_rows(task_logs_df.groupBy("task").count())
    )


def test_completed_vote_rows_limits_logs_per_task(spark, tables, logs):
    completed_df = QUERIES["completed_vote_rows"](spark, tables)
    assert get_max_logs_per_task(completed_df) <= 2 * LOGS_PER_TASK
    row_count = assert_matches_reference_sql(
        completed_df, tables, "completed_vote_rows"
    )
    assert row_count == logs * VOTES_PER_LOG * len(make_vote_events(0))


def test_statistics_by_log_limits_logs_per_task(spark, tables, logs):
    stats_df = QUERIES["vote_statistics_by_log"](spark, tables)
    assert get_max_logs_per_task(stats_df) <= 2 * LOGS_PER_TASK
    assert (
        assert_matches_reference_sql(stats_df, tables, "vote_statistics_by_log")
        == logs * VOTES_PER_LOG
    )


def test_training_vote_extraction_limits_logs_per_task(
    spark, tables, logs, capsys, monkeypatch
):
    def explain_and_stage(df, purpose):
        df.explain()
        return original_stage(df, purpose)

    original_stage = manual_release.stage
    monkeypatch.setattr(manual_release, "stage", explain_and_stage)
    predictions_df = QUERIES["predict_manual_release"](spark, tables)
    partition_counts = re.findall(
        r"hashpartitioning\(log_file_name#\d+, (\d+)\)", capsys.readouterr().out
    )
    assert partition_counts == [str(logs // LOGS_PER_TASK)]
    assert (
        predictions_df.filter("risk BETWEEN 0 AND 1").count()
        == logs // 2 * VOTES_PER_LOG
    )


def get_max_rows_per_task(df):
    partition_sizes_df = df.groupBy(spark_partition_id()).count()
    return max(count for _, count in collect_sorted_rows(partition_sizes_df))


def test_statistics_by_log_limits_rows_per_task_for_long_logs(
    spark, tables, logs, configure, capsys, monkeypatch
):
    def measure_and_stage(df, purpose):
        max_task_rows[purpose] = get_max_rows_per_task(df)
        return original_stage(df, purpose)

    max_task_rows, original_stage = {}, units.stage
    monkeypatch.setattr(units, "stage", measure_and_stage)
    configure(units.MAX_WINDOW_ROWS_SETTING, LINES_PER_LOG - 1)
    stats_df = QUERIES["vote_statistics_by_log"](spark, tables)
    assert max_task_rows["long-units"] <= 2 * LOGS_PER_TASK * LINES_PER_LOG

    stats_df.explain()
    block_shuffles = re.findall(
        r"_block\d#\w+, (\d+)\), (\w+)", capsys.readouterr().out
    )
    assert {origin for _, origin in block_shuffles} == {"REPARTITION_BY_NUM"}
    assert (
        min(int(num_partitions) for num_partitions, _ in block_shuffles)
        == logs // LOGS_PER_TASK
    )
    assert get_max_rows_per_task(stats_df) <= 2 * LOGS_PER_TASK * VOTES_PER_LOG
    assert (
        assert_matches_reference_sql(stats_df, tables, "vote_statistics_by_log")
        == logs * VOTES_PER_LOG
    )


def test_training_vote_extraction_limits_rows_per_task_for_long_logs(
    spark, tables, configure
):
    expected_df = QUERIES["predict_manual_release"](spark, tables)
    configure(units.MAX_WINDOW_ROWS_SETTING, LINES_PER_LOG - 1)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    assert (
        get_max_rows_per_task(derive_votes(spark, tables))
        <= 2 * LOGS_PER_TASK * LINES_PER_LOG
    )
    assert_same_rows(QUERIES["predict_manual_release"](spark, tables), expected_df)


@pytest.mark.parametrize("broadcast_bytes", [-1, 2**20])
def test_null_safe_join_preserves_partition_count_and_matches_nulls(
    spark, configure, broadcast_bytes
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    join_keys = [(None, None), (None, 0), ("", None), ("", 0), ("a", 1)]
    right_rows = [(*key, number) for number, key in enumerate(join_keys)]
    left_df = create_df(
        spark, [*join_keys, ("a", 1), ("b", None)], "name string, part long"
    )
    right_df = create_df(spark, right_rows, "name string, part long, number long")
    num_partitions = shuffle_partitions(spark) + 3
    joined_df = null_safe_join(
        left_df, right_df, ["name", "part"], "left", num_partitions
    )
    assert collect_sorted_rows(joined_df) == [
        *right_rows,
        ("a", 1, 4),
        ("b", None, None),
    ]
    assert joined_df.rdd.getNumPartitions() == num_partitions
