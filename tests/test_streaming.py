"""Test streaming tables with out-of-order data, duplicates, restarts and replayed batches."""

import random

import pyarrow.parquet as pq
import pytest

from boothlog.sources.chunks import CHUNK_BYTES_SETTING
from boothlog.sources.datasets import TYPED_LOG
from boothlog.sources.tables import read_table, table_path
from boothlog.streaming import files, lines, reports
from boothlog.streaming.feeds import replay_table, read_table_stream
from tests.comparison import assert_matches_reference_sql, collect_sorted_rows
from tests.made_up import (
    EDGE_CASE_FILE_NAMES,
    create_arrow_table,
    at,
    make_log_rows,
    serialize_log,
    make_vote_events,
    write_files,
)

LIVE_TABLES = {
    "stream_convert_logs": files.LiveTypedLog,
    "stream_vote_statistics": files.LiveVoteStatistics,
    "stream_vote_timeline": lines.LiveVoteTimeline,
    "stream_votes_per_window": lines.LiveVotesPerWindow,
    "stream_terminal_sessions": lines.LiveTerminalSessions,
    "stream_error_bursts": lines.LiveErrorBursts,
    "stream_log_status": lines.LiveLogStatus,
    "stream_votes_after_errors": lines.LiveVotesAfterErrors,
    "stream_official_progress": reports.LiveOfficialProgress,
}


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that appends source rows and resumes a new table instance from its checkpoint."""
    source_dir = tmp_path / "feed"
    source_dir.mkdir()

    def append_and_restart(table_cls, rows, *static_dfs):
        file_index = len(list(source_dir.iterdir()))
        pq.write_table(
            create_arrow_table(table_cls.source, rows),
            source_dir / f"{file_index}.parquet",
        )
        table = table_cls(spark, str(tmp_path / "live"), *static_dfs)
        return table.catch_up(
            read_table_stream(spark, str(source_dir), table_cls.source)
        )

    return append_and_restart


@pytest.mark.parametrize("name", LIVE_TABLES)
def test_failure_before_commit_causes_no_data_loss_or_duplicates(
    spark, awkward_tables, tmp_path, deliver, name
):
    table_cls, static_dfs = LIVE_TABLES[name], []
    if table_cls is reports.LiveOfficialProgress:
        static_dfs.append(read_table(spark, awkward_tables, "polling_sections"))
    rows = pq.read_table(table_path(awkward_tables, table_cls.source)).to_pylist()
    random.Random(3).shuffle(rows)

    deliver(table_cls, rows[::2], *static_dfs)
    # Simulate a failure between the sink write and the checkpoint commit, forcing a batch replay.
    for commit_file in (tmp_path / "live/checkpoint/commits").iterdir():
        commit_file.unlink()
    assert_matches_reference_sql(
        deliver(table_cls, rows[1::2], *static_dfs), awkward_tables, name
    )


def test_late_completion_event_renumbers_subsequent_votes(deliver):
    rows = make_log_rows(
        [*make_vote_events(0, booth=10), *make_vote_events(100, booth=20)]
    )
    late_row = rows.pop(4)
    columns = ("vote_no", "attempts", "booth_seconds")
    assert collect_sorted_rows(deliver(lines.LiveVoteTimeline, rows), *columns) == [
        (0, 2, 20)
    ]
    updated_df = deliver(lines.LiveVoteTimeline, [late_row, late_row, rows[2]])
    assert collect_sorted_rows(updated_df, *columns) == [(0, 1, 10), (1, 1, 20)]


def test_late_row_merges_two_sessions(deliver):
    first_row, late_row, last_row, next_session_row = make_log_rows(
        [(second, "x") for second in (0, 1_800, 3_600, 5_401)]
    )
    assert (
        deliver(
            lines.LiveTerminalSessions, [first_row, last_row, next_session_row]
        ).count()
        == 3
    )
    updated_df = deliver(lines.LiveTerminalSessions, [late_row])
    assert collect_sorted_rows(updated_df, "first_at", "row_count") == [
        (at(0), 3),
        (at(5_401), 1),
    ]


def test_files_in_a_watched_folder_are_converted_once(spark, tmp_path):
    content = serialize_log(make_log_rows(make_vote_events(0)))

    def ingest_files(new_files):
        folder = write_files(tmp_path / "in", new_files)
        table = files.LiveTypedLog(spark, str(tmp_path / "live"))
        table.catch_up_with_folder(folder)
        return collect_sorted_rows(
            TYPED_LOG.read(spark, table.table_path).groupBy("uf").count()
        )

    # The invalid binary content is synthetic.
    assert ingest_files(
        {"1_AA/a.csv": content, "1_BB/junk.csv": b"\x00\xff", "other/a.csv": content}
    ) == [
        ("AA", 5),
        ("BB", 1),
    ]
    assert (
        ingest_files({"2_AA/b.csv": content})
        == ingest_files({})
        == [("AA", 10), ("BB", 1)]
    )


@pytest.mark.parametrize(
    ("kind", "measure", "per_file"),
    [
        (files.LiveTypedLog, "count(DISTINCT log_file_name, line_no)", 5),
        (files.LiveVoteStatistics, "sum(NR_TENTATIVAS_BIOMETRIA)", 1),
    ],
)
def test_unreadable_watched_log_is_reported_then_loaded_after_repair(
    spark, tmp_path, configure, kind, measure, per_file
):
    def ingest_files():
        table = kind(spark, str(tmp_path / "live"))
        total = table.catch_up_with_folder(folder).selectExpr(measure).first()[0]
        return total / per_file, collect_sorted_rows(
            table.inbox.failures(), "file_path"
        )

    logs = dict.fromkeys(
        (*EDGE_CASE_FILE_NAMES, "1_CC/late.csv"),
        serialize_log(make_log_rows(make_vote_events(0))),
    )
    # The synthetic checksum sidecar does not match the contents of late.csv.
    extra_files = {
        "1_CC/empty.csv": b"",
        "1_CC/.late.csv.crc": b"crc\0\0\0\2\0\0\0\0\0",
    }
    folder = write_files(tmp_path / "in", logs | extra_files)
    configure(CHUNK_BYTES_SETTING, 100)
    assert ingest_files() == (4, [("1_CC/late.csv",)])
    (tmp_path / "in/1_CC/.late.csv.crc").unlink()
    assert ingest_files() == ingest_files() == (5, [])


def test_each_file_of_a_batch_is_read_once(spark, awkward_tables, tmp_path):
    table = files.LiveVoteStatistics(spark, str(tmp_path))
    query = table.start(replay_table(spark, awkward_tables, "log_files"))
    query.awaitTermination()
    input_row_count = sum(progress["numInputRows"] for progress in query.recentProgress)
    assert input_row_count == read_table(spark, awkward_tables, "log_files").count()


def test_replay_table_emits_multiple_micro_batches(spark, sample_tables):
    stream = replay_table(spark, sample_tables, "official_counts")
    query = stream.writeStream.format("noop").trigger(availableNow=True).start()
    query.awaitTermination()
    batch_sizes = [progress["numInputRows"] for progress in query.recentProgress]
    assert len(batch_sizes) == 3
    assert (
        sum(batch_sizes) == read_table(spark, sample_tables, "official_counts").count()
    )
