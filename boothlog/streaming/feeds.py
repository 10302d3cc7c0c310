"""Streaming sources that monitor folders for new Parquet files."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from boothlog.sources.scratch import create_scratch_folder
from boothlog.sources.tables import TABLE_SCHEMAS, read_table, table_path

REPLAY_BATCHES = 3


def read_table_stream(
    spark: SparkSession,
    folder: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files as they are moved into a folder, using the named table's schema."""
    return (
        _create_stream_reader(spark, files_per_batch)
        .schema(TABLE_SCHEMAS[table_name])
        .parquet(folder)
    )


def read_recursive_stream(
    spark: SparkSession, folder: str, schema_ddl: str
) -> DataFrame:
    """Stream a folder's Parquet files recursively. Each micro-batch reads all new files."""
    return (
        _create_stream_reader(spark, None)
        .schema(schema_ddl)
        .parquet(folder, recursiveFileLookup=True)
    )


def replay_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    num_batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay a stored table as a stream of micro-batches to backfill a live table.

    A table with at least ``num_batches`` files is streamed in place. Otherwise it is first split
    into more files in a scratch folder.
    """
    df = read_table(spark, data_dir, table_name)
    folder = table_path(data_dir, table_name)
    if len(df.inputFiles()) < num_batches:
        folder = f"{create_scratch_folder(spark, 'feed')}/rows"
        df.write.option(
            "maxRecordsPerFile", math.ceil(df.count() / num_batches)
        ).parquet(folder)
    num_files = len(spark.read.schema(df.schema).parquet(folder).inputFiles())
    return read_table_stream(
        spark, folder, table_name, max(1, math.ceil(num_files / num_batches))
    )


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    # By default, Spark ignores files more than a week older than the newest file it has seen.
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )
