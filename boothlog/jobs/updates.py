"""Incremental table updates that rewrite only the data affected by a delivery."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    isnull,
    lit,
    when,
    zeroifnull,
)

from boothlog import schemas
from boothlog.operators.units import MAX_BROADCAST_UNITS
from boothlog.plans.quality.profiles import PARTITION_COLUMNS
from boothlog.plans.turnout.official import REPORT_KEY, current_official_counts
from boothlog.plans.votes.extraction import extract_votes
from boothlog.plans.votes.statistics import vote_statistics
from boothlog.sources import folders
from boothlog.sources.datasets import (
    COPIED_LOG,
    STATISTICS_BY_STATE,
    TYPED_LOG,
    Dataset,
    create_empty_df,
)
from boothlog.sources.delivery import read_lines
from boothlog.sources.parsing import parse_typed_log
from boothlog.sources.revisions import KeyedTable, AppendOnlyTable
from boothlog.sources.scratch import stage

_JOURNAL = Dataset(schemas.TYPED_LOG)


class LogMerge:
    """Upsert a delivery into a stored typed log, replacing logs with the same file name.

    Overwriting a partition is not atomic, and the partition holds the only copy of its unchanged
    logs. New partitions are therefore first written to a write-ahead journal inside the table
    directory. A new merge starts by replaying any pending journal.

    Stored rows are already grouped by partition and incoming rows by file, so neither is shuffled.
    """

    def __init__(self, spark: SparkSession, delivery: str, typed_dir: str):
        self._spark = spark
        self._typed_dir = typed_dir
        self._journal = f"{typed_dir}/_merge/journal"
        self._pending = f"{typed_dir}/_merge/pending.json"
        self._publish_journal()

        self._stored = TYPED_LOG.read(spark, typed_dir)
        self._delivered = stage(
            parse_typed_log(read_lines(spark, delivery)), "delivered"
        )
        files = stage(
            self._delivered.select("log_file_name", *PARTITION_COLUMNS).distinct(),
            "files",
        )
        self.file_names = files.select("log_file_name")
        if files.count() <= MAX_BROADCAST_UNITS:
            self.file_names = broadcast(self.file_names)
        replaced_df = self._stored.join(self.file_names, "log_file_name", "left_semi")
        affected_partitions = (
            files.select(*PARTITION_COLUMNS)
            .union(replaced_df.select(*PARTITION_COLUMNS))
            .distinct()
        )
        # One entry per round and state, matching the table's partition directories.
        self.directories = sorted(
            [row.turno, row.uf] for row in affected_partitions.collect()
        )

    def merged_rows(self) -> DataFrame:
        """Return the merged log. The DataFrame is valid only until :meth:`commit` is called."""
        unchanged_df = self._stored.join(self.file_names, "log_file_name", "left_anti")
        return unchanged_df.unionByName(self._delivered)

    def commit(self) -> None:
        """Overwrite the partitions affected by the delivery."""
        if not self.directories:
            return
        affected_partitions = [lit(partition) for partition in self.directories]
        merged_df = self.merged_rows().filter(
            array(*PARTITION_COLUMNS).isin(affected_partitions)
        )
        _JOURNAL.write(merged_df, self._journal)
        folders.write_marker(self._spark, self._pending, json.dumps(self.directories))
        self._publish_journal()

    def _publish_journal(self) -> None:
        pending_partitions = json.loads(
            folders.read_marker(self._spark, self._pending) or "[]"
        )
        if pending_partitions:
            COPIED_LOG.replace_partitions(
                TYPED_LOG.read(self._spark, self._journal),
                self._typed_dir,
                lambda part: [part["turno"], part["uf"]] in pending_partitions,
            )
            folders.write_marker(self._spark, self._pending, "[]")


def merge_delivery(spark: SparkSession, delivery: str, typed_dir: str) -> DataFrame:
    """Merge a delivery into the stored typed log and return the outcome for each log.

    A file with no parsed rows does not replace the existing log.
    """
    merge = LogMerge(spark, delivery, typed_dir)
    row_counts = TYPED_LOG.read(spark, typed_dir).groupBy("log_file_name").count()
    before_df = stage(row_counts.withColumnRenamed("count", "rows_before"), "sizes")
    merge.commit()

    after_df = (
        TYPED_LOG.read(spark, typed_dir)
        .groupBy("log_file_name")
        .agg(
            count("*").alias("rows_after"),
            F.min("datetime").alias("first_at"),
            F.max("datetime").alias("last_at"),
        )
    )
    outcome = (
        when(isnull("delivered"), "kept")
        .when(isnull("rows_before"), "inserted")
        .otherwise("replaced")
    )
    return (
        after_df.join(before_df, "log_file_name", "left")
        .join(
            merge.file_names.withColumn("delivered", lit(True)), "log_file_name", "left"
        )
        .select(
            "log_file_name",
            outcome.alias("outcome"),
            zeroifnull("rows_before").alias("rows_before"),
            *("rows_after", "first_at", "last_at"),
        )
    )


def build_statistics(spark: SparkSession, typed_dir: str, statistics_dir: str) -> None:
    """Write the full log's statistics, partitioned by round and state for incremental refresh."""
    STATISTICS_BY_STATE.write(
        _compute_statistics(TYPED_LOG.read(spark, typed_dir)), statistics_dir
    )


def refresh_statistics(
    spark: SparkSession, delivery: str, typed_dir: str, statistics_dir: str
) -> list[str]:
    """Apply a delivery to the stored log and statistics, and return the affected states.

    Votes can merge across files but never across states, so each affected state is recomputed in
    full. The log is committed last so that a retry after a failure recomputes the same states.
    """
    merge = LogMerge(spark, delivery, typed_dir)
    states = sorted({uf for _, uf in merge.directories})
    if states:
        statistics = _compute_statistics(
            merge.merged_rows().filter(col("uf").isin(states))
        )
        STATISTICS_BY_STATE.replace_partitions(
            statistics, statistics_dir, lambda part: part["SG_UF"] in states
        )
    merge.commit()
    return states


def _compute_statistics(log: DataFrame) -> DataFrame:
    """Compute statistics from staged votes, which take far fewer bytes than a per-vote shuffle."""
    votes = stage(extract_votes(log).drop("log_file_name"), "votes")
    return vote_statistics(votes, stored=True)


class OfficialCounts:
    """A table of current official turnout, updated from report batches that arrive in any order.

    All reports are stored in an append-only table. Each batch recomputes only its own sections from
    their full history, so late or duplicate reports cannot overwrite newer data or count twice.
    """

    def __init__(self, spark: SparkSession, table_dir: str):
        schema = current_official_counts(
            create_empty_df(spark, schemas.OFFICIAL_COUNTS)
        ).schema
        self._reports = AppendOnlyTable(
            spark, f"{table_dir}/reports", schemas.OFFICIAL_COUNTS, REPORT_KEY
        )
        self._current = KeyedTable(spark, f"{table_dir}/current", schema, REPORT_KEY)

    def load(self, reports: DataFrame) -> None:
        """Upsert a batch of reports."""
        revision = self._current.next_revision()
        self._reports.append(reports, revision)
        history = self._reports.touched_by(revision)
        self._current.upsert(current_official_counts(history), revision)

    def read(self) -> DataFrame:
        """Return the current report for each section and round."""
        return self._current.read()
