"""Readers for the input tables, each stored as a ``<table>.parquet`` file or folder."""

from pyspark.sql import DataFrame, SparkSession

from boothlog import schemas

TABLE_SCHEMAS = {
    "terminal_log": schemas.TYPED_LOG,
    "log_files": schemas.LOG_FILES,
    "polling_sections": schemas.POLLING_SECTIONS,
    "electorate_profile": schemas.ELECTORATE_PROFILE,
    "official_counts": schemas.OFFICIAL_COUNTS,
    "terminals": schemas.TERMINALS,
    "municipalities": schemas.MUNICIPALITIES,
    "battery_readings": schemas.BATTERY_READINGS,
    "events": schemas.EVENTS,
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table under ``data_dir``."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def read_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed lines of all logs loaded so far."""
    return read_table(spark, data_dir, "terminal_log")
