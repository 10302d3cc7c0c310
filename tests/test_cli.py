"""Tests for every CLI command, run against a small synthetic delivery."""

import shutil

import pytest

from boothlog.cli import main
from boothlog.sources.datasets import STATISTICS, VOTES
from boothlog.sources.tables import table_path
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.made_up import (
    header,
    make_log_rows,
    serialize_log,
    make_vote_events,
    write_files,
)

LOG_FILE_NAME = "1_AA/t1-00100-0009-0001.csv"
LOG_ROWS = make_log_rows([*header(), *make_vote_events(0), *make_vote_events(100)])


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    """Return a directory containing ``delivery`` and the output of all three stages."""
    root_dir = tmp_path_factory.mktemp("cli")
    delivery_dir = write_files(
        root_dir / "delivery", {LOG_FILE_NAME: serialize_log(LOG_ROWS) + b"cut short"}
    )
    assert main(["run", delivery_dir, str(root_dir)], spark) == 0
    return root_dir


@pytest.fixture
def run(spark, root, awkward_tables, tmp_path, capsys):
    def run_command(line, exit_code=0):
        dirs = {"root": root, "out": tmp_path, "tables": awkward_tables}
        assert main([arg.format(**dirs) for arg in line.split()], spark) == exit_code
        return capsys.readouterr().out

    return run_command


@pytest.mark.parametrize(
    ("line", "printed"),
    [
        ("scan {root}/delivery", "16 log lines"),
        ("quarantine {root}/delivery {out}/bad", "too_few_fields"),
        (
            "profile {root}/votes {root}/statistics",
            "votes per section: OK\ntime bound: OK",
        ),
        ("check {root}/votes {root}/statistics {out}/report", "round_attributed"),
        ("sample {root}/typed_log --seed 4", "log_file_name"),
        ("unpack {tables}/log_files.parquet {out}/files", "9 logs unpacked"),
        ("stream vote-statistics {root}/delivery {out}/live", "TV-1"),
        ("query log_inventory {tables}", "missing_lines"),
    ],
)
def test_command_prints_expected_output(run, line, printed):
    assert printed in run(line)


@pytest.mark.parametrize(
    "line",
    [
        "export {root}/typed_log {out}/result",
        "audit-sample {root}/typed_log {out}/result",
        "load-counts {tables}/official_counts.parquet {out}/result",
        "query delivery_audit {tables} --output {out}/result",
    ],
)
def test_command_writes_output_files(run, tmp_path, line):
    run(line)
    assert any((tmp_path / "result").rglob("part-*"))


def test_running_stages_individually_matches_full_pipeline(spark, run, root, tmp_path):
    assert "1 directories converted" in run("convert {root}/delivery {out}/typed")
    run("extract {out}/typed {out}/votes")
    run("statistics {out}/votes {out}/statistics")
    assert_same_rows(
        *(
            STATISTICS.read(spark, f"{base_dir}/statistics")
            for base_dir in (tmp_path, root)
        )
    )


def test_garbled_log_is_repaired_and_incomplete_vote_fails_check(spark, run, tmp_path):
    log_rows = make_log_rows([*header(), *make_vote_events(0), (50, "AWAIT")])
    write_files(
        tmp_path / "in", {LOG_FILE_NAME: serialize_log(log_rows, encoding="utf-8")}
    )
    run("convert {out}/in {out}/typed")
    run("extract {out}/typed {out}/votes --repair --strict")
    assert (
        collect_sorted_rows(VOTES.read(spark, f"{tmp_path}/votes"), "secao")
        == [("0001",)] * 6
    )
    run("check {out}/votes {root}/statistics {out}/report", exit_code=1)


def test_metadata_is_written_and_looked_up(run):
    run("metadata {root}/typed_log {out}/metadata")
    assert "TV-1" in run("look-up {out}/metadata 2022-10-02 " + LOG_FILE_NAME)


def test_incremental_delivery_is_merged_and_refreshed(run, root, tmp_path):
    shutil.copytree(root / "typed_log", tmp_path / "typed")
    write_files(tmp_path / "later", {"2_BB/late.csv": serialize_log(LOG_ROWS)})
    run("build {out}/typed {out}/statistics")
    assert "inserted" in run("merge {out}/later {out}/typed")
    assert "refreshed: BB" in run("refresh {out}/later {out}/typed {out}/statistics")


def test_official_progress_requires_sections_option(spark, awkward_tables, tmp_path):
    reports_path = table_path(awkward_tables, "official_counts")
    with pytest.raises(SystemExit, match="--sections"):
        main(["stream", "official-progress", reports_path, str(tmp_path)], spark)
