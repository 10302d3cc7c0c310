"""Extract a packed delivery into individual log files."""

import logging
from collections.abc import Iterable, Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull

from boothlog.sources.delivery import top_level_directory, is_log_path
from boothlog.sources.raw_files import FILE_ERRORS, Folder, map_partitions_with_folders

logger = logging.getLogger(__name__)


class UnpackResult(NamedTuple):
    """Counts of successful and failed log file writes."""

    written: int
    failed: int


def unpack_logs(files_df: DataFrame, output_dir: str) -> UnpackResult:
    """Write each readable log to ``output_dir/TURNO_UF/NAME.csv``, preserving its file name.

    A failed write (e.g. a file name that is too long) does not block the other files. Failures
    are logged per directory.
    """

    def write_partition(rows: Iterable[dict], target: Folder) -> Iterator[dict]:
        for row in rows:
            result = {"file_path": row["file_path"]}
            try:
                with target.create(row["file_path"]) as output_stream:
                    output_stream.write(row["file_bytes"])
            except FILE_ERRORS as error:
                result["error"] = f"{row['file_path']}: {error}"
            yield result

    logs_df = (
        files_df.filter(is_log_path(col("file_path")))
        .select("file_path", "file_bytes")
        .dropna()
    )
    dir_stats = (
        map_partitions_with_folders(
            logs_df, write_partition, "file_path string, error string", output_dir
        )
        .groupBy(top_level_directory("file_path"))
        .agg(count_if(isnull("error")), count("error"), F.min("error"))
        .collect()
    )
    for directory, _, num_failed, error in dir_stats:
        if num_failed:
            logger.error(
                "%d logs of %s were not unpacked, such as %s",
                num_failed,
                directory,
                error,
            )
    return UnpackResult(
        sum(row[1] for row in dir_stats), sum(row[2] for row in dir_stats)
    )
