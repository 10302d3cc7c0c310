"""Tests for the jobs' on-disk output, including recovery after a crash."""

import hashlib
import re
from io import BytesIO
from pathlib import Path
from zipfile import ZIP_DEFLATED, ZipFile

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import countDistinct

from boothlog.jobs import archives, exports, queries, stages, updates
from boothlog.plans.turnout.official import current_official_counts
from boothlog.sources.datasets import (
    STATISTICS,
    STATISTICS_BY_STATE,
    TYPED_LOG,
    Dataset,
)
from boothlog.sources.tables import read_log, read_table, table_path
from tests.comparison import (
    assert_matches_reference_sql,
    assert_same_rows,
    collect_sorted_rows,
)
from tests.made_up import (
    OPENING_TIME,
    create_table_df,
    header,
    make_log_rows,
    serialize_log,
    make_vote_events,
    write_files,
)


class SimulatedCrash(Exception):
    """Raised to simulate the application crashing in the middle of a job."""


def stop(*args, **options):
    raise SimulatedCrash


def day(vote_count, **header_fields):
    return [
        *header(**header_fields),
        *(event for n in range(vote_count) for event in make_vote_events(100 * n)),
    ]


def make_day_log_bytes(vote_count, **header_fields):
    return serialize_log(make_log_rows(day(vote_count, **header_fields)))


def list_parquet_files(directory, substring):
    return {
        path for path in Path(directory).rglob("*.parquet") if substring in str(path)
    }


def count_rows_per_log(spark, typed_dir):
    return dict(
        collect_sorted_rows(
            TYPED_LOG.read(spark, typed_dir).groupBy("log_file_name").count()
        )
    )


@pytest.fixture
def store(spark, tmp_path):
    rows = [
        *make_log_rows(day(1, turno="7"), "1_AA/aborted.csv"),
        *make_log_rows(day(1, secao="2"), "1_AA/neighbour.csv"),
        *make_log_rows(day(1), "1_BB/far.csv"),
    ]
    TYPED_LOG.write(
        create_table_df(spark, "terminal_log", rows), str(tmp_path / "typed")
    )
    return str(tmp_path / "typed")


@pytest.fixture
def resent(tmp_path):
    files = {
        "1_AA/aborted.csv": make_day_log_bytes(2),
        "1_CC/new.csv": make_day_log_bytes(3),
        "1_BB/far.csv": b"\n",
    }
    return write_files(tmp_path / "resent", files)


MERGED_ROW_COUNTS = {
    "1_AA/aborted.csv": 15,
    "1_AA/neighbour.csv": 10,
    "1_BB/far.csv": 10,
    "1_CC/new.csv": 20,
}


def test_convert_overwrites_only_delivered_partitions(spark, store, tmp_path):
    untouched_files = list_parquet_files(store, "uf=BB")
    stages.convert_delivery(
        spark, write_files(tmp_path / "a", {"1_AA/a.csv": make_day_log_bytes(2)}), store
    )
    assert count_rows_per_log(spark, store) == {"1_AA/a.csv": 15, "1_BB/far.csv": 10}
    stages.convert_delivery(
        spark, write_files(tmp_path / "b", {"1_AA/a.csv": b"\n"}), store
    )
    assert count_rows_per_log(spark, store) == {"1_BB/far.csv": 10}
    assert list_parquet_files(store, "uf=BB") == untouched_files


@pytest.fixture
def damaged(tmp_path, configure):
    """Return a delivery with one unreadable file, simulating disk corruption."""
    files = {
        "1_AA/a.csv": make_day_log_bytes(2) + b"cut",
        "1_BB/sound.csv": make_day_log_bytes(1),
        "notes.txt": b"x",
    }
    delivery_dir = write_files(tmp_path / "damaged", files)
    # The fake .crc sidecar file causes a checksum mismatch on read.
    write_files(
        delivery_dir,
        {"1_BB/b.csv": b"text", "1_BB/.b.csv.crc": b"crc\0\0\0\2\0\0\0\0\0"},
    )
    configure("fs.file.impl", "org.apache.hadoop.fs.LocalFileSystem")
    configure("fs.file.impl.disable.cache", "true")
    return delivery_dir


def test_convert_reports_failed_directory_and_preserves_existing_rows(
    spark, store, damaged
):
    result = stages.convert_delivery(spark, damaged, store)
    assert result.converted == ["1_AA"]
    assert "b.csv" in result.failed["1_BB"]
    assert count_rows_per_log(spark, store) == {"1_AA/a.csv": 16, "1_BB/far.csv": 10}


def test_quarantine_continues_after_unreadable_file(spark, damaged, tmp_path):
    quarantine_df = exports.write_quarantine(
        spark, damaged, str(tmp_path / "quarantine")
    )
    assert collect_sorted_rows(quarantine_df) == [
        ("1_AA/a.csv", 16, "too_few_fields", 1, "cut"),
        ("1_BB/b.csv", None, "unreadable", None, None),
        ("notes.txt", None, "bad_path", None, None),
    ]


def test_pipeline_resumes_after_crash_without_stale_output(
    spark, tmp_path, monkeypatch
):
    output_dir = str(tmp_path / "out")
    stages.run_all_stages(
        spark,
        write_files(tmp_path / "old", {"1_BB/b.csv": make_day_log_bytes(1)}),
        output_dir,
    )

    delivery_dir = write_files(tmp_path / "new", {"1_AA/a.csv": make_day_log_bytes(2)})
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(stages, "write_statistics", stop)
        stages.run_all_stages(spark, delivery_dir, output_dir)
    monkeypatch.setattr(stages, "convert_delivery", stop)
    monkeypatch.setattr(stages, "write_votes", stop)
    stages.run_all_stages(spark, delivery_dir, output_dir, resume=True)

    statistics_df = STATISTICS.read(
        spark, stages.StageFolders.below(output_dir).statistics
    )
    assert collect_sorted_rows(
        statistics_df, "SG_UF", "NR_ZONA", "NR_SEQ_VOTO", "TEMPO_TOTAL"
    ) == [
        ("AA", "0009", 0, 29),
        ("AA", "0009", 1, 29),
    ]


def test_missing_delivery_preserves_existing_output(spark, tmp_path):
    output_dir = write_files(tmp_path, {"typed_log/earlier.parquet": b"kept"})
    with pytest.raises(FileNotFoundError):
        stages.run_all_stages(spark, str(tmp_path / "mistyped"), output_dir)
    assert list_parquet_files(output_dir, "earlier")


def test_merge_upserts_whole_files_and_is_idempotent(spark, store, resent):
    untouched_files = list_parquet_files(store, "uf=BB")
    report_df = updates.merge_delivery(spark, resent, store)
    assert collect_sorted_rows(
        report_df, "log_file_name", "outcome", "rows_before", "rows_after"
    ) == [
        ("1_AA/aborted.csv", "replaced", 10, 15),
        ("1_AA/neighbour.csv", "kept", 10, 10),
        ("1_BB/far.csv", "kept", 10, 10),
        ("1_CC/new.csv", "inserted", 0, 20),
    ]
    updates.merge_delivery(spark, resent, store)
    assert count_rows_per_log(spark, store) == MERGED_ROW_COUNTS
    assert list_parquet_files(store, "uf=BB") == untouched_files


def test_merge_recovers_from_crash_during_partition_swap_without_data_loss(
    spark, store, resent, monkeypatch
):
    def delete_partition_and_crash(*args):
        for path in list_parquet_files(store, "uf=AA"):
            path.unlink()
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Dataset, "replace_partitions", delete_partition_and_crash)
        updates.merge_delivery(spark, resent, store)
    updates.merge_delivery(spark, resent, store)
    assert count_rows_per_log(spark, store) == MERGED_ROW_COUNTS


def test_restarted_refresh_rewrites_only_affected_states(
    spark, store, resent, tmp_path, monkeypatch
):
    statistics_dir = str(tmp_path / "statistics")
    updates.build_statistics(spark, store, statistics_dir)
    untouched_files = list_parquet_files(statistics_dir, "SG_UF=BB")
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(updates.LogMerge, "commit", stop)
        updates.refresh_statistics(spark, resent, store, statistics_dir)
    assert updates.refresh_statistics(spark, resent, store, statistics_dir) == [
        "AA",
        "CC",
    ]

    vote_counts_df = (
        STATISTICS_BY_STATE.read(spark, statistics_dir)
        .groupBy("NR_TURNO", "SG_UF")
        .count()
    )
    assert collect_sorted_rows(vote_counts_df) == [
        (1, "AA", 3),
        (1, "BB", 1),
        (1, "CC", 3),
    ]
    assert (
        untouched_files
        and list_parquet_files(statistics_dir, "SG_UF=BB") == untouched_files
    )
    assert count_rows_per_log(spark, store) == MERGED_ROW_COUNTS


def test_refresh_does_not_shuffle_or_sort_full_log_rows(
    spark, awkward_tables, configure, capsys, monkeypatch
):
    def explain_log_writes(writer, df):
        if df.columns == TYPED_LOG.schema.names:
            df.explain()
        original_init(writer, df)

    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    original_init = DataFrameWriter.__init__
    monkeypatch.setattr(DataFrameWriter, "__init__", explain_log_writes)
    statistics_df = queries.refresh_statistics(spark, awkward_tables)

    plans = capsys.readouterr().out
    assert "LeftAnti" in plans
    assert not re.search(r"\bExchange|Sort", plans)
    assert assert_matches_reference_sql(
        statistics_df, awkward_tables, "refresh_statistics"
    )


def test_official_count_loads_are_order_independent_and_idempotent(
    spark, awkward_tables, tmp_path
):
    reports_df = read_table(spark, awkward_tables, "official_counts")
    for batch_filter in ("report_id >= 20", "report_id < 20", "report_id < 5"):
        updates.OfficialCounts(spark, str(tmp_path)).load(
            reports_df.filter(batch_filter)
        )
    stored_df = updates.OfficialCounts(spark, str(tmp_path)).read()
    assert_same_rows(stored_df, current_official_counts(reports_df))


def test_export_round_trips_and_preserves_file_order(spark, awkward_tables, tmp_path):
    log_path = table_path(awkward_tables, "terminal_log")
    marked_df = exports.export_marked_votes(spark, log_path, str(tmp_path))
    reader = spark.read.schema(marked_df.schema).options(**exports.TSV_OPTIONS)
    assert_same_rows(reader.csv(str(tmp_path)), marked_df.replace("", None))

    sort_keys = []
    for part_file in sorted(tmp_path.glob("*.csv")):
        column_names, *rows = (
            line.split("\t") for line in part_file.read_text("utf-8").splitlines()
        )
        assert column_names == marked_df.columns
        sort_keys += [(row[0], int(row[1])) for row in rows]
    assert sort_keys == sorted(sort_keys)


def test_metadata_can_be_looked_up_by_day(spark, store, tmp_path):
    metadata_dir = str(tmp_path / "metadata")
    exports.write_daily_metadata(spark, store, metadata_dir)
    metadata_df = exports.look_up_metadata(
        spark, metadata_dir, OPENING_TIME.date(), "1_AA/neighbour.csv"
    )
    assert collect_sorted_rows(metadata_df, "zona", "secao") == [("0009", "2")]


def test_audit_sample_contains_every_line_of_sampled_logs(
    spark, awkward_tables, tmp_path
):
    log_df = read_log(spark, awkward_tables)
    log_path = table_path(awkward_tables, "terminal_log")
    sampled_logs_df = exports.write_audit_sample(
        spark, log_path, str(tmp_path), one_in=3
    )
    key_columns = ["turno", "uf", "log_file_name"]
    lines_df = TYPED_LOG.read(spark, str(tmp_path / "lines"))
    assert_same_rows(
        lines_df,
        log_df.join(sampled_logs_df, key_columns, "left_semi").select(*log_df.columns),
    )
    assert collect_sorted_rows(
        lines_df.groupBy(*key_columns).count()
    ) == collect_sorted_rows(sampled_logs_df, *key_columns, "row_count")

    weight_totals_df = sampled_logs_df.groupBy("turno", "uf").agg(
        F.round(F.sum("sample_weight"))
    )
    stratum_sizes_df = log_df.groupBy("turno", "uf").agg(countDistinct("log_file_name"))
    assert collect_sorted_rows(weight_totals_df) == collect_sorted_rows(
        stratum_sizes_df
    )


def make_zip_archive(members):
    buffer = BytesIO()
    with ZipFile(buffer, "w", ZIP_DEFLATED) as archive:
        for name, data in members.items():
            archive.writestr(name, data)
    return buffer.getvalue()


def test_unpack_archives_extracts_only_logs_and_is_idempotent(spark, tmp_path, caplog):
    # The corrupt members and the truncated archive are synthetic.
    members = {
        "../deep/São A.logjez": make_zip_archive(
            {"logd.dat": b"\xed\r\n", "other.dat": b"x"}
        ),
        "again/São A.logjez": make_zip_archive({"logd.dat": b"second"}),
        "empty.logjez": make_zip_archive({"logd.dat": b""}),
        "junk.logjez": b"no archive",
        "hollow.logjez": make_zip_archive({"other.dat": b"x"}),
        "result.bu": b"x",
    }
    source_dir = write_files(
        tmp_path / "in", {"1_AA.zip": make_zip_archive(members), "1_BB.zip": b"PK cut"}
    )
    for _ in range(2):
        report_df = archives.unpack_archives(spark, source_dir, str(tmp_path / "out"))
        assert collect_sorted_rows(
            report_df, "file_path", "outcome", "byte_count", "sha256"
        ) == [
            ("1_AA/São A.csv", "duplicate", None, None),
            ("1_AA/São A.csv", "unpacked", 3, hashlib.sha256(b"\xed\r\n").hexdigest()),
            ("1_AA/empty.csv", "unpacked", 0, hashlib.sha256().hexdigest()),
            ("1_AA/hollow.csv", "unreadable", None, None),
            ("1_AA/junk.csv", "unreadable", None, None),
        ]
        written_files = {
            path.name: path.read_bytes() for path in (tmp_path / "out").glob("*/*")
        }
        assert written_files == {"São A.csv": b"\xed\r\n", "empty.csv": b""}
    assert "1_BB.zip" in caplog.text
