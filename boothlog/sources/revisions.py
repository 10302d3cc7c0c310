"""Versioned Parquet tables for incremental loads.

Each load is written to its own ``revision=N`` folder and committed with a marker file. Rewriting a
revision overwrites it, so a job or stream interrupted at any point can safely retry its last load.
Loads write only their changes instead of rewriting the whole table.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, desc, lit, pmod, row_number
from pyspark.sql.types import LongType, StructField, StructType

from boothlog.operators.joins import null_safe_join
from boothlog.sources import folders
from boothlog.sources.datasets import create_empty_df

_CHANGES_MARKER = "_COMMITTED_CHANGES"
_SNAPSHOT_MARKER = "_COMMITTED_SNAPSHOT"

_BUCKETS = 65_536
_LOADS_PER_MERGE = 8


class _VersionedTable:
    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path
        self.schema = schema

    def next_revision(self) -> int:
        """Return the latest committed revision plus one, or 0 if there is none."""
        return max(self._committed("_COMMITTED_*"), default=-1) + 1

    def _committed(self, marker: str) -> list[int]:
        marker_paths = folders.glob_paths(self.spark, self.path, f"revision=*/{marker}")
        return sorted(
            int(path.split("/")[0].removeprefix("revision=")) for path in marker_paths
        )

    def _write(self, df: DataFrame, revision: int, marker: str, **options: int) -> None:
        folder = f"{self.path}/revision={revision}"
        df.select(*self.schema.names).write.mode("overwrite").options(
            **options
        ).parquet(folder)
        folders.write_marker(self.spark, f"{folder}/{marker}")

    def _read(self, revisions: Sequence[int]) -> DataFrame:
        schema = StructType([*self.schema, StructField("revision", LongType())])
        if not revisions:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(
            *(f"{self.path}/revision={revision}" for revision in revisions)
        )


class AppendOnlyTable(_VersionedTable):
    """An append-only table optimized for lookups by group key.

    Files are sorted by a hash of ``group_key`` and use small Parquet row groups, so reads can skip
    unrelated data. To limit the number of files to open, every 8th load compacts the previous 7,
    every 64th the previous 63, and so on. Revisions superseded by compaction are never read again.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        group_key: Sequence[str],
        row_group_rows: int = 20_000,
    ):
        metadata_schema = StructType.fromDDL("_bucket int, _load bigint")
        super().__init__(spark, path, StructType([*schema, *metadata_schema]))
        self.row_schema = schema
        self.group = group_key
        self._options = {"parquet.block.row.count.limit": row_group_rows}

    def append(self, df: DataFrame, revision: int) -> None:
        """Append ``df`` as the given revision, compacting earlier revisions when due."""
        bucket = pmod(F.hash(*self.group), lit(_BUCKETS))
        load_df = df.withColumns(
            {"_bucket": bucket, "_load": lit(revision).cast("long")}
        )
        to_compact = [
            n
            for n in self._needed_before(revision)
            if n >= _first_load_in_revision(revision)
        ]
        merged_df = load_df.select(*self.schema.names).union(
            self._read(to_compact).drop("revision")
        )
        sorted_df = merged_df.hint("rebalance", "_bucket").sortWithinPartitions(
            "_bucket"
        )
        self._write(sorted_df, revision, _CHANGES_MARKER, **self._options)

    def touched_by(self, revision: int) -> DataFrame:
        """Return the rows added in a revision and all earlier rows with the same group keys."""
        load_df = self._read([revision]).filter(col("_load") == revision)
        buckets = load_df.agg(collect_set("_bucket")).first()[0]
        candidates_df = self._read(self._needed_before(revision + 1)).filter(
            f"_bucket IN ({', '.join(map(str, buckets)) or 'NULL'})"
        )
        matched_df = null_safe_join(
            candidates_df, load_df.select(*self.group).distinct(), self.group, "semi"
        )
        return matched_df.select(*self.row_schema.names)

    def _needed_before(self, revision: int) -> list[int]:
        active_revisions = []
        for committed_revision in reversed(self._committed(_CHANGES_MARKER)):
            if committed_revision < revision:
                active_revisions.append(committed_revision)
                revision = _first_load_in_revision(committed_revision)
        return active_revisions


def _first_load_in_revision(revision: int) -> int:
    num_loads = 1
    while (revision + 1) % (num_loads * _LOADS_PER_MERGE) == 0:
        num_loads *= _LOADS_PER_MERGE
    return revision + 1 - num_loads


class KeyedTable(_VersionedTable):
    """A merge-on-read table that exposes the latest record for each key.

    Once a read would have to merge ``max_revisions`` revisions, the next load is written as a full
    snapshot. Revisions older than the latest snapshot are never read again.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        max_revisions: int = 32,
    ):
        super().__init__(spark, path, schema)
        self.key = key
        self.max_revisions = max_revisions

    def upsert(self, df: DataFrame, revision: int) -> None:
        """Upsert the rows of ``df``, which must have unique keys."""
        prior_revisions = self._needed_before(revision)
        if len(prior_revisions) < self.max_revisions:
            self._write(df, revision, _CHANGES_MARKER)
            return
        changes_df = df.select(*self.schema.names, lit(revision).alias("revision"))
        snapshot_df = self._newest(self._read(prior_revisions).unionByName(changes_df))
        self._write(snapshot_df, revision, _SNAPSHOT_MARKER)

    def read(self) -> DataFrame:
        """Return the latest record for each key."""
        return self._newest(self._read(self._needed_before(self.next_revision())))

    def _needed_before(self, revision: int) -> list[int]:
        last_snapshot = max(
            (n for n in self._committed(_SNAPSHOT_MARKER) if n < revision), default=0
        )
        return [
            n for n in self._committed("_COMMITTED_*") if last_snapshot <= n < revision
        ]

    def _newest(self, versions_df: DataFrame) -> DataFrame:
        row_num = row_number().over(
            Window.partitionBy(*self.key).orderBy(desc("revision"))
        )
        return (
            versions_df.withColumn("_age", row_num)
            .filter("_age = 1")
            .select(*self.schema.names)
        )
