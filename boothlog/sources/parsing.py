"""Parse log lines into fields.

Lines are split on tabs only. A CSV parser would treat everything after an unclosed quote as a
single field, and would not provide line numbers.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, split, substring_index
from pyspark.sql.types import DataType, StructType, TimestampNTZType

from boothlog import schemas
from boothlog.functions.clock import parse_log_time
from boothlog.functions.text import empty_as_null
from boothlog.sources.delivery import FIELD_SEPARATOR, top_level_directory


def parse_fields(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Add the schema's columns. Empty, missing or invalid fields are null; extras are dropped."""
    split_df = lines_df.withColumn("_fields", split("raw_line", FIELD_SEPARATOR))
    raw_columns = {
        name: empty_as_null(get("_fields", i)) for i, name in enumerate(schema.names)
    }
    typed_columns = {
        field.name: _cast_field(col(field.name), field.dataType) for field in schema
    }
    return split_df.withColumns(raw_columns).withColumns(typed_columns).drop("_fields")


def parse_raw_log(lines_df: DataFrame) -> DataFrame:
    """Parse each line into its six raw fields."""
    return parse_fields(lines_df, schemas.RAW_LOG_LINE).select(
        *schemas.RAW_LOG_LINE.names
    )


def parse_typed_log(lines_df: DataFrame) -> DataFrame:
    """Parse lines into typed fields and add the source file, round and state from the path."""
    directory = top_level_directory("file_path")
    lineage_columns = {
        "log_file_name": col("file_path"),
        "turno": substring_index(directory, "_", 1),
        "uf": substring_index(directory, "_", -1),
    }
    parsed_df = parse_fields(lines_df, schemas.LOG_LINE).withColumns(lineage_columns)
    return parsed_df.select(*schemas.TYPED_LOG.names)


def _cast_field(column: Column, data_type: DataType) -> Column:
    return (
        parse_log_time(column)
        if isinstance(data_type, TimestampNTZType)
        else column.try_cast(data_type)
    )
