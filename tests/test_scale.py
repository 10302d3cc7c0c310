"""Test query plan scalability: shuffle counts, scan pruning and data skew handling."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, size, spark_partition_id

from boothlog.catalog import discover_queries
from boothlog.functions.clock import from_epoch_seconds
from boothlog.models.anomalies import rank_by_score
from boothlog.models.templates import learn_message_templates, parse_messages
from boothlog.operators import catch_up
from boothlog.operators.units import MAX_WINDOW_ROWS_SETTING, GroupSpec
from boothlog.plans.logs import step_to_message
from boothlog.plans.metadata.announcements import fill_metadata_in_file_order
from boothlog.plans.terminals.incidents import clock_regressions
from boothlog.plans.votes.extraction import extract_votes
from boothlog.plans.votes.file_order import segment_in_file_order
from boothlog.plans.votes.marking import event_deltas, mark_log_votes
from boothlog.plans.votes.statistics import vote_statistics
from tests.comparison import collect_sorted_rows

QUERIES = discover_queries()
HOT_KEY_ROWS = 200_000


@pytest.fixture
def plan_of(spark, sample_tables, configure, capsys):
    configure("spark.sql.maxMetadataStringLength", 10_000)

    def explain(name):
        QUERIES[name](spark, sample_tables).explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def hot_log(spark, configure):
    """Return a factory for skewed DataFrames whose rows all belong to one log.

    Automatic broadcast joins and partition coalescing are disabled so they cannot mask skew.
    """
    configure(MAX_WINDOW_ROWS_SETTING, 5_000)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)

    def build_log(seconds_expr, steps):
        return spark.range(HOT_KEY_ROWS, numPartitions=8).select(
            lit("1_AA/hot.csv").alias("log_file_name"),
            lit("AA").alias("uf"),
            col("id").alias("line_no"),
            from_epoch_seconds(expr(seconds_expr)).alias("datetime"),
            lit("VOTA").alias("operation_label_2"),
            step_to_message(lit(steps)[col("id") % len(steps)]).alias("operation"),
        )

    return build_log


def get_max_rows_per_task(df, expected_total=HOT_KEY_ROWS):
    """Return the largest output row count of any task, forcing evaluation of every column."""
    hashed_df = df.select(
        spark_partition_id().alias("task"), F.hash(*df.columns).alias("row")
    )
    sizes = [
        row[1]
        for row in collect_sorted_rows(
            hashed_df.groupBy("task").agg(count("*"), F.max("row"))
        )
    ]
    assert sum(sizes) == expected_total
    return max(sizes)


@pytest.mark.parametrize(
    "name",
    [
        "battery_intervals",
        "busy_periods",
        "completed_vote_rows",
        "error_context",
        "event_deltas",
        "event_segment_statistics",
        "fill_metadata_in_file_order",
        "peak_hour_per_log",
        "segment_in_file_order",
        "unique_log_events",
        "vote_statistics_by_log",
        "vote_timeline",
    ],
)
def test_unskewed_logs_use_one_shuffle_and_no_python_udfs_or_joins(plan_of, name):
    plan = plan_of(name)
    assert plan.count("Exchange") == 1
    assert not re.search("Python|Arrow|Pandas|Join", plan)


def test_section_summary_pushes_down_filters_and_prunes_columns(plan_of):
    plan = plan_of("section_summary")
    assert re.search(r"PushedFilters: \[In\(operation_label_2", plan)
    assert not re.search("operation_id|some_id|modelo_urna", plan)


@pytest.mark.parametrize("second", ["id", "0"], ids=["running clock", "stuck clock"])
@pytest.mark.parametrize("plan", [extract_votes, event_deltas])
def test_time_ordered_plans_avoid_skew(hot_log, plan, second):
    assert (
        get_max_rows_per_task(plan(hot_log(second, ["AWAIT", "DONE"])))
        < HOT_KEY_ROWS / 3
    )


@pytest.mark.parametrize("plan", [segment_in_file_order, fill_metadata_in_file_order])
def test_file_ordered_plans_avoid_skew(hot_log, plan):
    assert (
        get_max_rows_per_task(plan(hot_log("id", ["AWAIT", "DONE"]))) < HOT_KEY_ROWS / 3
    )


def test_group_totals_avoid_skew(hot_log):
    group_spec = GroupSpec(("log_file_name",), split=True)
    totals_df = group_spec.with_totals(hot_log("id", ["DONE"]), lines=count("*"))
    assert (
        get_max_rows_per_task(totals_df.where(col("lines") == HOT_KEY_ROWS))
        < HOT_KEY_ROWS / 3
    )


def test_statistics_cover_all_rows_of_unterminated_vote(hot_log):
    result_df = vote_statistics(extract_votes(hot_log("id", ["TYPED", "ATTEMPT1"])))
    assert collect_sorted_rows(
        result_df, "NR_TENTATIVAS_BIOMETRIA", "TEMPO_DIGITACAO", "TEMPO_BIOMETRIA"
    ) == [(HOT_KEY_ROWS // 2, HOT_KEY_ROWS // 2 - 1, HOT_KEY_ROWS // 2)]


def test_tree_fanout_stays_bounded_with_far_future_timestamp(hot_log, monkeypatch):
    def spy(*args):
        levels.extend(original_tree_levels(*args))
        return levels

    levels = []
    original_tree_levels = catch_up.tree_levels
    monkeypatch.setattr(catch_up, "tree_levels", spy)
    log_df = hot_log(
        "CASE id WHEN 5 THEN 1e9::bigint WHEN 70 THEN 150000 ELSE id END", ["DONE"]
    )
    result_df = clock_regressions(
        log_df, GroupSpec(("log_file_name",), split=True, block_rows=5_000)
    )
    assert collect_sorted_rows(result_df, "line_no", "recovered_line_no") == [
        (6, None),
        (71, 150_000),
    ]
    assert (
        max(level.agg(F.max(size("_children"))).first()[0] for level in levels) <= 5_000
    )


def test_clock_regressions_avoid_skew_with_decreasing_timestamps(hot_log):
    result_df = clock_regressions(
        hot_log(f"if(id = {HOT_KEY_ROWS - 1}, 0, -id)", ["DONE"])
    )
    recovered_df = result_df.where(col("recovered_line_no") == HOT_KEY_ROWS - 1)
    assert get_max_rows_per_task(recovered_df, HOT_KEY_ROWS - 2) < HOT_KEY_ROWS / 3


def test_join_avoids_skew_with_identical_hashes(hot_log):
    constant_columns = dict.fromkeys(
        ("operation_id", "operation_label", "some_id"), lit("A")
    )
    log_df = (
        hot_log("id", ["AWAIT"]).where("line_no < 2000").withColumns(constant_columns)
    )
    assert get_max_rows_per_task(mark_log_votes(log_df), 2_000**2) < 2_000**2 / 5


def test_tied_scores_are_ranked_in_parallel(hot_log):
    scores_df = hot_log("id", ["DONE"]).selectExpr(
        "string(line_no) log_file_name", "0D anomaly_score"
    )
    ranked_df = rank_by_score(scores_df)
    assert get_max_rows_per_task(ranked_df) < HOT_KEY_ROWS / 3
    assert (
        ranked_df.selectExpr("count(DISTINCT rank_no)", "max(rank_no)").first()
        == (HOT_KEY_ROWS,) * 2
    )


def test_identical_messages_are_parsed_in_parallel(hot_log):
    log_df = hot_log("id", ["ATTEMPT1"])
    assert (
        get_max_rows_per_task(parse_messages(log_df, learn_message_templates(log_df)))
        < HOT_KEY_ROWS / 3
    )
