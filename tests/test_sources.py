"""Test file ingestion and the tables that jobs maintain. All file contents are synthetic."""

import os
import zlib

import pytest

from boothlog.jobs.queries import convert_logs
from boothlog.plans.quality.deliveries import quarantine_bad_lines
from boothlog.session import default_settings
from boothlog.sources import chunks, delivery, folders, scratch
from boothlog.sources.datasets import VOTES
from boothlog.sources.parsing import parse_raw_log, parse_typed_log
from boothlog.sources.revisions import KeyedTable, AppendOnlyTable
from boothlog.sources.unpack import unpack_logs
from tests.comparison import collect_sorted_rows
from tests.made_up import (
    EDGE_CASE_FILE_NAMES,
    at,
    create_table_df,
    make_log_rows,
    serialize_log,
    make_delivered_file_rows,
    create_df,
    write_files,
    write_tables,
)

RAW_LOG_BYTES = (
    b'02/10/2022 08:00:01\tINFO\t7\tVOTA\t"T\xedtulo \\\tA1\r\n'
    b" \t\n"
    b"31/02/2022 08:00:00\t\t7 \r"
    b"02/10/2022 02:30:00\tERRO\t7\tGAP\tx\tA2\textra"
)
BYTE_ORDER_MARK = b"\xef\xbb\xbf"
TOO_LONG_NAME = f"1_AA/{'ç' * 200}.csv"


def count_scanned_rows(collected_df):
    """Return the total rows output by the scan nodes of an already collected DataFrame."""
    scans = collected_df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(n).metrics().apply("numOutputRows").value()
        for n in range(scans.size())
    )


def test_lines_are_numbered_split_and_typed(spark, tmp_path):
    skipped_paths = (
        "1_AA_old/a.csv",
        "1_AA/a.tmp",
        "1_AA/a.CSV",
        "1_AA/deeper/a.csv",
        "a.csv",
    )
    folder = write_files(
        tmp_path / "in [a]",
        dict.fromkeys(("02_AA/a b+.csv", *skipped_paths), RAW_LOG_BYTES),
    )
    lines_df = delivery.read_lines(spark, folder)
    name = "02_AA/a b+.csv"
    assert collect_sorted_rows(parse_typed_log(lines_df)) == [
        (name, 1, at(1), "INFO", "7", "VOTA", '"Título \\', "A1", "AA", "02"),
        (name, 3, None, None, "7 ", None, None, None, "AA", "02"),
        (name, 4, at(-19_800), "ERRO", "7", "GAP", "x", "A2", "AA", "02"),
    ]
    assert ("31/02/2022 08:00:00", "7 ") in collect_sorted_rows(
        parse_raw_log(lines_df), "datetime", "log_id"
    )


@pytest.mark.parametrize("chunk_bytes", [7, 1_013, 1 << 20])
def test_lines_are_independent_of_chunk_size(spark, tmp_path, configure, chunk_bytes):
    files = {
        "1_AA/large ç.csv": BYTE_ORDER_MARK + RAW_LOG_BYTES * 30,
        "1_AA/returns.csv": b"\ra\r\r\nb\n\r" * 20,
        "1_AA/long.csv": b"x" * 4_101 + b"\r\n" + b"y" * 9_000,
    }
    configure(chunks.CHUNK_BYTES_SETTING, chunk_bytes)
    folder = write_files(tmp_path, files)
    unchunked_df = create_table_df(spark, "log_files", make_delivered_file_rows(files))
    assert collect_sorted_rows(
        delivery.read_lines(spark, folder)
    ) == collect_sorted_rows(delivery.split_lines(unchunked_df))
    quarantined = collect_sorted_rows(
        quarantine_bad_lines(delivery.read_files(spark, folder))
    )
    assert quarantined == collect_sorted_rows(quarantine_bad_lines(unchunked_df))
    assert quarantined[0][:3] == ("1_AA/large ç.csv", 1, "bad_datetime")


@pytest.mark.parametrize("chunk_bytes", [700, 1 << 20])
def test_checksum_mismatch_marks_entire_file_unreadable(
    spark, tmp_path, configure, chunk_bytes
):
    content = b"x" * 2_000
    blocks = (content[start : start + 512] for start in range(0, len(content), 512))
    checksums = b"crc\0\0\0\2\0" + b"".join(
        zlib.crc32(x).to_bytes(4, "big") for x in blocks
    )
    files = {"1_AA/sound.csv": content, "1_AA/bad.csv": content[:1_900] + b"\n" * 100}
    files |= dict.fromkeys(("1_AA/.sound.csv.crc", "1_AA/.bad.csv.crc"), checksums)
    configure(chunks.CHUNK_BYTES_SETTING, chunk_bytes)
    quarantined_df = quarantine_bad_lines(
        delivery.read_files(spark, write_files(tmp_path, files))
    )
    assert collect_sorted_rows(quarantined_df, "file_path", "reason") == [
        ("1_AA/bad.csv", "unreadable"),
        ("1_AA/sound.csv", "too_few_fields"),
    ]


def test_files_in_folder_are_converted_or_quarantined(spark, tmp_path):
    invalid_paths = ("pendentes/e.csv", "1_AA/.tmp", "_notes", "1_AA/_deeper/a.csv")
    files = dict.fromkeys(
        EDGE_CASE_FILE_NAMES, serialize_log(make_log_rows([(0, "x")]))
    )
    folder = write_files(
        tmp_path, files | dict.fromkeys(("1_AA/empty.csv", *invalid_paths), b"")
    )
    converted = collect_sorted_rows(delivery.read_lines(spark, folder), "file_path")
    assert converted == [(name,) for name in sorted(EDGE_CASE_FILE_NAMES)]
    os.mkfifo(tmp_path / "1_AA/pipe.csv")
    quarantined_df = quarantine_bad_lines(delivery.read_files(spark, folder))
    expected = dict.fromkeys(invalid_paths, "bad_path") | {
        "1_AA/pipe.csv": "unreadable"
    }
    assert dict(collect_sorted_rows(quarantined_df, "file_path", "reason")) == expected


def test_unpack_preserves_names_and_bytes_and_prevents_path_traversal(spark, tmp_path):
    names = (
        "1_AA/a.csv",
        "1_AA/.csv",
        "_/_hidden.csv",
        "1_a:b/[*] %20+ç.csv",
        ".._/...csv",
    )
    logs = {
        name: name.encode() + bytes(range(256)) for name in names + EDGE_CASE_FILE_NAMES
    }
    invalid_files = {
        "../1_AA/out.csv": b"x",
        "1_AA/unreadable.csv": None,
        TOO_LONG_NAME: b"x",
    }
    folder = str(tmp_path / "unpacked")
    assert unpack_logs(
        create_table_df(
            spark, "log_files", make_delivered_file_rows(logs | invalid_files)
        ),
        folder,
    ) == (len(logs), 1)
    assert (
        dict(
            collect_sorted_rows(
                delivery.read_files(spark, folder), "file_path", "file_bytes"
            )
        )
        == logs
    )
    assert [path.name for path in tmp_path.iterdir()] == ["unpacked"]


def test_converts_packed_log_with_name_exceeding_filesystem_limit(spark, tmp_path):
    files = dict.fromkeys((*EDGE_CASE_FILE_NAMES, TOO_LONG_NAME), b"x")
    converted = convert_logs(
        spark, write_tables(tmp_path, log_files=make_delivered_file_rows(files))
    )
    assert collect_sorted_rows(converted, "log_file_name") == [
        (name,) for name in sorted(files)
    ]


def test_partition_values_round_trip(spark, tmp_path):
    partition_values = [(None, "", None), ("01", "A/A", "0009"), ("1", "AA", "9")]
    df = create_df(spark, partition_values, "turno string, uf string, zona string")
    VOTES.write(
        VOTES.empty(spark).unionByName(df, allowMissingColumns=True), str(tmp_path)
    )
    assert (
        collect_sorted_rows(VOTES.read(spark, str(tmp_path)), "turno", "uf", "zona")
        == partition_values
    )


def test_upsert_keeps_latest_row_across_snapshots_and_retries(spark, tmp_path):
    def make_batch(*rows):
        return create_df(spark, rows, "key string, value long")

    table = KeyedTable(
        spark, str(tmp_path), make_batch().schema, ["key"], max_revisions=2
    )
    table.upsert(make_batch(("a", 0), (None, 0), ("old", 0)), 0)
    table.upsert(make_batch(("a", 1)), 1)
    table.upsert(make_batch(("lost", 2)), 2)
    table.upsert(make_batch((None, 2)), 2)
    table.upsert(make_batch(("b", 3)), 3)
    make_batch(("a", 4)).write.parquet(str(tmp_path / "revision=4"))
    assert collect_sorted_rows(table.read()) == [
        (None, 2),
        ("a", 1),
        ("b", 3),
        ("old", 0),
    ]
    assert table.next_revision() == 4
    assert not any("revision=0" in name for name in table.read().inputFiles())


def test_append_only_table_reads_affected_groups_with_data_skipping(
    spark, tmp_path, configure
):
    def make_batch(revision):
        unrelated_df = spark.range(2_000).selectExpr(
            f"concat({revision}, '-', id % 20) AS log", "id"
        )
        return unrelated_df.union(make_single_row_df(revision))

    def make_single_row_df(revision):
        return create_df(spark, [(None, revision)], "log string, id long")

    configure("spark.sql.adaptive.enabled", False)
    table = AppendOnlyTable(
        spark, str(tmp_path), make_single_row_df(0).schema, ["log"], row_group_rows=100
    )
    for revision in range(17):
        table.append(
            (
                make_single_row_df(revision)
                if revision in (8, 16)
                else make_batch(revision)
            ),
            revision,
        )
        if revision == 7:
            table.append(make_batch(revision), revision)
        if revision in (8, 16):
            affected_df = table.touched_by(revision)
            assert sorted(row.id for row in affected_df.collect()) == list(
                range(revision + 1)
            )
            assert count_scanned_rows(affected_df) <= 450
    assert table.touched_by(15).count() == 2_000 + 16


def test_staged_tables_are_written_to_checkpoint_folder(spark):
    files = scratch.stage(spark.range(3), "numbers").inputFiles()
    assert files and all(
        spark.conf.get(scratch.CHECKPOINT_SETTING) in name for name in files
    )


def test_scratch_scope_removes_only_its_own_folders(spark, tmp_path):
    existing_folder = scratch.create_scratch_folder(spark, "before")
    with scratch.scratch_scope(spark):
        scoped_folder = scratch.create_scratch_folder(spark, "inside")
    folders.remove_temp_folder(spark, str(tmp_path))
    assert folders.exists(spark, existing_folder) and tmp_path.exists()
    assert not folders.exists(spark, scoped_folder)


def test_default_settings_preserve_session_values_and_reset_on_exit(spark, configure):
    configure("made.up.chosen", "own")
    with pytest.raises(ZeroDivisionError):
        with default_settings(
            spark, {"made.up.chosen": "default", "made.up.open": "default"}
        ):
            scoped_values = spark.conf.get("made.up.chosen"), spark.conf.get(
                "made.up.open"
            )
            raise ZeroDivisionError
    assert scoped_values == ("own", "default")
    assert (spark.conf.get("made.up.chosen"), spark.conf.get("made.up.open", None)) == (
        "own",
        None,
    )
