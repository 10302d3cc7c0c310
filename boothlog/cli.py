"""Command-line interface. Run with ``python -m boothlog COMMAND ...`` or ``spark-submit``.

A command exits with status 1 if a directory could not be converted or a quality check fails.
"""

import argparse
import datetime
import logging
import time
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from boothlog.catalog import discover_queries
from boothlog.jobs import archives, exports, inspection, stages, updates
from boothlog.plans.quality.profiles import statistics_profile
from boothlog.session import session_builder
from boothlog.sources.datasets import STATISTICS, VOTES
from boothlog.sources.delivery import is_packed, read_packed
from boothlog.sources.tables import TABLE_SCHEMAS
from boothlog.sources.unpack import unpack_logs
from boothlog.streaming import feeds, files, lines, reports

Arguments = argparse.Namespace

LIVE_TABLES = {
    "typed-log": files.LiveTypedLog,
    "vote-statistics": files.LiveVoteStatistics,
    "vote-timeline": lines.LiveVoteTimeline,
    "votes-per-window": lines.LiveVotesPerWindow,
    "terminal-sessions": lines.LiveTerminalSessions,
    "error-bursts": lines.LiveErrorBursts,
    "log-status": lines.LiveLogStatus,
    "votes-after-errors": lines.LiveVotesAfterErrors,
    "official-progress": reports.LiveOfficialProgress,
}

_MAX_DISPLAY_ROWS = 500


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    if spark is None:
        spark = session_builder(f"boothlog {args.command}").getOrCreate()
    return int(args.run(spark, args) or 0)


def _cmd_unpack(spark: SparkSession, args: Arguments) -> bool:
    """Unpack a delivery stored as a table into individual log files."""
    written, failed = unpack_logs(read_packed(spark, args.delivery), args.output)
    print(f"{written} logs unpacked, {failed} failed")
    return failed > 0


def _cmd_unzip(spark: SparkSession, args: Arguments) -> None:
    """Extract the published archives for each round and state into a delivery directory."""
    archives.unpack_archives(spark, args.archives, args.delivery).groupBy(
        "outcome"
    ).count().show()


def _cmd_scan(spark: SparkSession, args: Arguments) -> None:
    """Count and show a delivery's raw log lines, with all fields as strings."""
    inspection.scan_delivery(spark, args.delivery).show(truncate=False)


def _cmd_quarantine(spark: SparkSession, args: Arguments) -> None:
    """Write a delivery's malformed lines and unusable files to a quarantine table."""
    exports.write_quarantine(spark, args.delivery, args.output).groupBy(
        "reason"
    ).count().show()


def _cmd_convert(spark: SparkSession, args: Arguments) -> bool:
    """Stage 1: convert raw text files to the typed log."""
    return _report_conversion(
        stages.convert_delivery(spark, args.delivery, args.typed_log)
    )


def _cmd_extract(spark: SparkSession, args: Arguments) -> None:
    """Stage 2: extract votes from the typed log."""
    stages.write_votes(spark, args.typed_log, args.votes, args.strict, args.repair)


def _cmd_statistics(spark: SparkSession, args: Arguments) -> None:
    """Stage 3: write one row of statistics per vote."""
    stages.write_statistics(spark, args.votes, args.statistics)


def _cmd_run(spark: SparkSession, args: Arguments) -> bool:
    """Run all three stages."""
    return _report_conversion(
        stages.run_all_stages(spark, args.delivery, args.output, args.resume)
    )


def _cmd_check(spark: SparkSession, args: Arguments) -> bool:
    """Run all data quality checks, then write and show the results."""
    report = inspection.write_quality_report(
        spark, args.votes, args.statistics, args.output
    )
    report.show(truncate=False)
    return not report.filter("NOT passed").isEmpty()


def _cmd_profile(spark: SparkSession, args: Arguments) -> None:
    """Show summary counts and check results for the votes and statistics."""
    statistics = STATISTICS.read(spark, args.statistics)
    inspection.count_completed_votes(spark, args.votes).orderBy("uf", "turno").show(
        _MAX_DISPLAY_ROWS
    )
    inspection.show_unattributed_rows(VOTES.read(spark, args.votes))
    statistics_profile(statistics).orderBy("profile", "bucket").show(
        _MAX_DISPLAY_ROWS, truncate=False
    )
    inspection.report_votes_per_section_check(statistics)
    inspection.report_time_bound_check(statistics)


def _cmd_sample(spark: SparkSession, args: Arguments) -> None:
    """Show a random sample of the typed log."""
    inspection.preview_typed_log(spark, args.typed_log, seed=args.seed)


def _cmd_audit_sample(spark: SparkSession, args: Arguments) -> None:
    """Sample one in twenty logs, stratified by round and state, and write their lines."""
    exports.write_audit_sample(spark, args.typed_log, args.output, seed=args.seed)


def _cmd_export(spark: SparkSession, args: Arguments) -> None:
    """Export the marked vote lines as TSV."""
    exports.export_marked_votes(spark, args.typed_log, args.output)


def _metadata(spark: SparkSession, args: Arguments) -> None:
    """Write daily metadata for each log."""
    exports.write_daily_metadata(spark, args.typed_log, args.metadata)


def _cmd_look_up(spark: SparkSession, args: Arguments) -> None:
    """Show a log's metadata for a given date (YYYY-MM-DD)."""
    log_date = datetime.date.fromisoformat(args.day)
    exports.look_up_metadata(spark, args.metadata, log_date, args.log_file_name).show(
        truncate=False
    )


def _cmd_merge(spark: SparkSession, args: Arguments) -> None:
    """Upsert a delivery into a stored typed log by file name."""
    updates.merge_delivery(spark, args.delivery, args.typed_log).groupBy(
        "outcome"
    ).count().show()


def _cmd_build(spark: SparkSession, args: Arguments) -> None:
    """Write a typed log's statistics, partitioned by round and state for incremental refresh."""
    updates.build_statistics(spark, args.typed_log, args.statistics)


def _cmd_refresh(spark: SparkSession, args: Arguments) -> None:
    """Merge a delivery and recompute statistics for the affected states."""
    states = updates.refresh_statistics(
        spark, args.delivery, args.typed_log, args.statistics
    )
    print("refreshed:", *states)


def _cmd_load_counts(spark: SparkSession, args: Arguments) -> None:
    """Upsert a batch of official reports into the current counts table."""
    batch_df = spark.read.schema(TABLE_SCHEMAS["official_counts"]).parquet(args.reports)
    updates.OfficialCounts(spark, args.output).load(batch_df)


def _cmd_stream(spark: SparkSession, args: Arguments) -> None:
    """Incrementally update a live table as files arrive in the input directory."""
    table_cls = LIVE_TABLES[args.table]
    static_dfs = []
    if table_cls is reports.LiveOfficialProgress:
        if not args.sections:
            raise SystemExit("official-progress needs --sections")
        static_dfs.append(
            spark.read.schema(TABLE_SCHEMAS["polling_sections"]).parquet(args.sections)
        )
    table = table_cls(spark, args.output, *static_dfs)
    if isinstance(table, files.FileSourceTable) and not is_packed(args.input):
        table.catch_up_with_folder(args.input)
        while args.every:
            time.sleep(args.every)
            table.catch_up_with_folder(args.input)
    else:
        stream = feeds.read_table_stream(
            spark, args.input, table_cls.source, args.files_per_batch
        )
        table.start(stream, args.every and f"{args.every} seconds").awaitTermination()
    table.read().show(truncate=False)


def _cmd_query(spark: SparkSession, args: Arguments) -> None:
    """Run a named query on a directory of input tables."""
    result = discover_queries()[args.name](spark, args.tables)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def _report_conversion(conversion: stages.ConversionResult) -> bool:
    print(
        f"{len(conversion.converted)} directories converted, {len(conversion.failed)} failed"
    )
    for directory in conversion.failed:
        print("failed:", directory)
    return bool(conversion.failed)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="boothlog", description="Jobs on voting-terminal logs."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *positionals: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for positional in positionals:
            subparser.add_argument(positional)
        return subparser

    add_command("convert", _cmd_convert, "delivery", "typed_log")
    extract_parser = add_command("extract", _cmd_extract, "typed_log", "votes")
    extract_parser.add_argument(
        "--strict", action="store_true", help="break ties by line number"
    )
    extract_parser.add_argument(
        "--repair", action="store_true", help="restore garbled accents first"
    )
    add_command("statistics", _cmd_statistics, "votes", "statistics")
    run_parser = add_command("run", _cmd_run, "delivery", "output")
    run_parser.add_argument(
        "--resume", action="store_true", help="skip what the last run completed"
    )
    add_command("check", _cmd_check, "votes", "statistics", "output")
    add_command("profile", _cmd_profile, "votes", "statistics")

    add_command("unzip", _cmd_unzip, "archives", "delivery")
    add_command("unpack", _cmd_unpack, "delivery", "output")
    add_command("scan", _cmd_scan, "delivery")
    add_command("quarantine", _cmd_quarantine, "delivery", "output")
    add_command("merge", _cmd_merge, "delivery", "typed_log")
    add_command("build", _cmd_build, "typed_log", "statistics")
    add_command("refresh", _cmd_refresh, "delivery", "typed_log", "statistics")
    add_command("load-counts", _cmd_load_counts, "reports", "output")

    add_command("export", _cmd_export, "typed_log", "output")
    add_command("metadata", _metadata, "typed_log", "metadata")
    add_command("look-up", _cmd_look_up, "metadata", "day", "log_file_name")
    for sample_parser in (
        add_command("sample", _cmd_sample, "typed_log"),
        add_command("audit-sample", _cmd_audit_sample, "typed_log", "output"),
    ):
        sample_parser.add_argument("--seed", type=int, default=0)

    stream_parser = add_command("stream", _cmd_stream)
    stream_parser.add_argument("table", choices=LIVE_TABLES)
    stream_parser.add_argument("input")
    stream_parser.add_argument("output")
    stream_parser.add_argument(
        "--every", type=int, help="in seconds; by default stop when caught up"
    )
    stream_parser.add_argument(
        "--files-per-batch", type=int, help="of a folder of Parquet files"
    )
    stream_parser.add_argument(
        "--sections", help="the register of sections, for official-progress"
    )

    names = sorted(discover_queries())
    query_parser = add_command("query", _cmd_query)
    query_parser.add_argument(
        "name", choices=names, metavar="name", help=", ".join(names)
    )
    query_parser.add_argument("tables")
    query_parser.add_argument(
        "--output", help="write Parquet to this new folder instead of showing rows"
    )
    return parser
