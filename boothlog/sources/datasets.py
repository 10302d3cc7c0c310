"""Parquet datasets shared between jobs."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.types import StructType

from boothlog import schemas
from boothlog.session import default_settings
from boothlog.sources import folders

_MISSING_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"

# Creating directories and files dominates the cost of small writes, so keep even a small
# partitioned write parallel.
_SMALL_PARTITION_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k"
}

# Concurrent writers let a task skip buffering and sorting its rows by the partition columns.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "100"}

# Stored logs are mostly hexadecimal line hashes, which the default codec compresses poorly.
_COMPRESSION_SETTINGS = {"spark.sql.parquet.compression.codec": "zstd"}


@dataclass(frozen=True)
class Dataset:
    """A Parquet dataset layout with an explicit schema.

    Partition paths do not distinguish ``''`` from null. The partition columns in ``never_null`` are
    known to be non-null, so their missing values are read back as ``''``.

    With ``arrange=False``, writes skip the shuffle and sort: each task writes one file per output
    partition it encounters. This is useful when copying data that is already stored.
    """

    schema: StructType
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    never_null: tuple[str, ...] = ()
    arrange: bool = True

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read all partitions under ``path``. Unpartitioned tables are also supported."""
        df = spark.read.schema(self.schema).parquet(path)
        return df.select(
            *(
                coalesce(name, lit("")).alias(name) if name in self.never_null else name
                for name in self.schema.names
            )
        )

    def write(self, df: DataFrame, path: str) -> None:
        """Overwrite the entire dataset."""
        self._overwrite(df, path, "static")

    def replace_partitions(
        self, df: DataFrame, path: str, should_replace: Callable[[dict[str, str]], bool]
    ) -> None:
        """Overwrite the partitions present in ``df`` using dynamic partition overwrite.

        ``should_replace`` receives each existing partition's values, with ``''`` for a missing
        value. Partitions absent from ``df`` are emptied if it returns True, and otherwise kept.
        """
        spark = df.sparkSession
        pattern = "/".join(f"{name}=*" for name in self.partition_by)
        existing_files = {
            folder: folders.glob_paths(spark, f"{path}/{folder}", "*.parquet")
            for folder in folders.glob_paths(spark, path, pattern)
            if should_replace(_parse_partition_values(folder))
        }
        self._overwrite(df, path, "dynamic")
        for folder, file_names in existing_files.items():
            if file_names and folders.exists(spark, f"{path}/{folder}/{file_names[0]}"):
                empty_df = self.empty(spark).drop(*self.partition_by)
                empty_df.write.mode("overwrite").parquet(f"{path}/{folder}")

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with the dataset's schema."""
        return create_empty_df(spark, self.schema)

    def _arranged(self, df: DataFrame) -> DataFrame:
        """Rebalance by the partition columns and sort within partitions, as configured."""
        if self.partition_by:
            # Rebalancing writes one file per small partition and splits large ones across tasks.
            df = df.hint("rebalance", *self.partition_by)
        if self.sort_by:
            df = df.sortWithinPartitions(*self.partition_by, *self.sort_by)
        return df

    def _overwrite(self, df: DataFrame, path: str, mode: str) -> None:
        df = df.select(*self.schema.names)
        settings = _CONCURRENT_WRITER_SETTINGS
        if self.arrange:
            df = self._arranged(df)
            settings = _SMALL_PARTITION_SETTINGS
        settings = _COMPRESSION_SETTINGS | (settings if self.partition_by else {})
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", mode)
        with default_settings(df.sparkSession, settings):
            writer.partitionBy(*self.partition_by).parquet(path)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite an unpartitioned Parquet table and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    columns = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(*columns).limit(0)


def _parse_partition_values(partition_path: str) -> dict[str, str]:
    pairs = (part.split("=", 1) for part in partition_path.split("/"))
    return {
        key: "" if value == _MISSING_PARTITION_VALUE else unquote(value)
        for key, value in pairs
    }


TYPED_LOG = Dataset(
    schemas.TYPED_LOG,
    partition_by=("turno", "uf"),
    sort_by=("log_file_name", "line_no"),
    never_null=("turno", "uf"),
)
COPIED_LOG = replace(TYPED_LOG, sort_by=(), arrange=False)
VOTES = Dataset(schemas.VOTES, partition_by=("turno", "uf", "zona"), never_null=("uf",))
STATISTICS = Dataset(schemas.VOTE_STATISTICS)
STATISTICS_BY_STATE = Dataset(
    schemas.VOTE_STATISTICS, partition_by=("NR_TURNO", "SG_UF"), never_null=("SG_UF",)
)
