"""Live tables that ingest whole log files."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from boothlog.plans.votes.extraction import extract_votes
from boothlog.plans.votes.statistics import (
    SECTION_KEY,
    VOTE_KEY,
    vote_statistics,
    with_vote_key,
)
from boothlog.sources.datasets import TYPED_LOG
from boothlog.sources.delivery import split_lines
from boothlog.sources.parsing import parse_typed_log
from boothlog.sources.scratch import stage
from boothlog.streaming.base import LiveTable, RecomputedTable
from boothlog.streaming.inbox import LogStagingArea


class FileSourceTable(LiveTable):
    """A live table sourced from a stream of packed files or a folder of raw files."""

    source = "log_files"

    @cached_property
    def inbox(self) -> LogStagingArea:
        """The staging area that stores ingested raw logs and records read failures."""
        return LogStagingArea(self.spark, f"{self.folder}/inbox")

    def catch_up_with_folder(self, delivery_path: str) -> DataFrame:
        """Process a folder's new and previously unreadable logs, and return the updated table."""
        self.inbox.collect(delivery_path)
        return self.catch_up(self.inbox.stream())


class LiveTypedLog(FileSourceTable):
    """The typed log, partitioned by round and state. The file sink ensures exactly-once appends."""

    def read(self) -> DataFrame:
        return TYPED_LOG.read(self.spark, self.table_path)

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        log_df = parse_typed_log(split_lines(stream_df)).hint(
            "rebalance", *TYPED_LOG.partition_by
        )
        writer = log_df.writeStream.partitionBy(*TYPED_LOG.partition_by)
        return writer.format("parquet").option("path", self.table_path)


class LiveVoteStatistics(RecomputedTable, FileSourceTable):
    """Per-vote statistics. A later file for the same section updates any overlapping votes."""

    key = VOTE_KEY
    group = SECTION_KEY

    def facts(self, batch_df: DataFrame) -> DataFrame:
        log_df = stage(parse_typed_log(split_lines(batch_df)), "parsed")
        return with_vote_key(extract_votes(log_df)).drop("log_file_name")

    def compute(self, facts_df: DataFrame) -> DataFrame:
        return vote_statistics(facts_df.drop(*VOTE_KEY))
