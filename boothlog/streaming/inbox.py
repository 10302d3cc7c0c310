"""Incrementally stage logs from a landing folder so that a stream reads each exactly once."""

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from boothlog.sources import folders
from boothlog.sources.chunks import read_chunks
from boothlog.sources.datasets import write_table
from boothlog.sources.delivery import is_log_path
from boothlog.sources.raw_files import list_folder
from boothlog.sources.scratch import scratch_scope, stage
from boothlog.streaming.feeds import read_recursive_stream

logger = logging.getLogger(__name__)

_CHUNK_SCHEMA = "file_path string, lines_before bigint, file_bytes binary"


class LogStagingArea:
    """A Parquet copy of the ingested logs that serves as a streaming source.

    Logs are read as in the batch job, regardless of name or size. Each ingestion run commits all
    fully readable logs together. The rest are reported by :meth:`failures` and retried on every
    run, so they are loaded once fixed.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._received = f"{folder}/received"
        folders.create(spark, self._received)

    def collect(self, delivery_path: str) -> None:
        """Ingest every ``TURNO_UF/NAME.csv`` file in a folder that has not been staged yet."""
        reader = self.spark.read.schema(_CHUNK_SCHEMA)
        ingested_df = reader.parquet(
            folders.escape_glob(self._received), recursiveFileLookup=True
        )
        logs_df = list_folder(self.spark, delivery_path).filter(
            is_log_path(col("file_path"))
        )
        with scratch_scope(self.spark):
            chunks_df = stage(
                read_chunks(
                    logs_df.join(ingested_df, "file_path", "anti"), delivery_path
                ),
                "arrivals",
            )
            errors_df = (
                chunks_df.dropna(subset="error")
                .groupBy("file_path")
                .agg(F.min("error"))
            )
            failed_df = write_table(
                errors_df.toDF("file_path", "error"), f"{self.folder}/failures"
            )
            if num_failed := failed_df.count():
                logger.error(
                    "%d logs could not be read; see %s/failures",
                    num_failed,
                    self.folder,
                )
            valid_df = chunks_df.drop("error").join(failed_df, "file_path", "anti")
            if not valid_df.isEmpty():
                run_id = uuid.uuid4().hex
                valid_df.write.parquet(temp_path := f"{self.folder}/drafts/{run_id}")
                folders.commit_folder(
                    self.spark, temp_path, f"{self._received}/{run_id}"
                )

    def failures(self) -> DataFrame:
        """Return ``file_path, error`` for each log that the last ingestion run failed to read."""
        return self.spark.read.parquet(folders.escape_glob(f"{self.folder}/failures"))

    def stream(self) -> DataFrame:
        """Stream the staged logs as chunks. A log is never split across micro-batches."""
        return read_recursive_stream(
            self.spark, folders.escape_glob(self._received), _CHUNK_SCHEMA
        )
