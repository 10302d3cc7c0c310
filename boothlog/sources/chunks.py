"""Read text files of any size as line-aligned chunks, each with a count of the preceding lines.

Each file is split into byte ranges, and a chunk contains the lines that start in one range. Small
and large files use the same code path; a small file simply has a single range.
"""

import re
import sys
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, greatest, least, lit, sequence

from boothlog.sources.raw_files import (
    FILE_ERRORS,
    Folder,
    map_partitions_with_folders,
    repartition_work,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

CHUNK_BYTES_SETTING = "spark.boothlog.chunkBytes"
DEFAULT_CHUNK_BYTES = 32 * 1024 * 1024

_RANGE_SCHEMA = (
    "file_path string, size long, start long, end long, lines long, error string"
)
_CHUNK_SCHEMA = "file_path string, lines_before long, file_bytes binary, error string"
_LINE_END = re.compile(rb"\r\n|\r|\n")
_SEARCH_BYTES = 4_096


def read_chunks(files: DataFrame, folder: str) -> DataFrame:
    """Read files as chunks with columns ``file_path, lines_before, file_bytes, error``.

    ``files`` lists the ``file_path`` and ``size`` of the files to read from ``folder``. An empty
    file yields one empty chunk. An unreadable chunk has ``error`` set instead of ``file_bytes``.
    """
    chunk_size = int(
        files.sparkSession.conf.get(CHUNK_BYTES_SETTING, str(DEFAULT_CHUNK_BYTES))
    )
    start_offsets = sequence(lit(0), greatest(col("size") - 1, lit(0)), lit(chunk_size))
    ranges = files.select("file_path", "size", explode(start_offsets).alias("start"))
    ranges = ranges.withColumn("end", least(col("start") + chunk_size, "size"))
    line_counts = map_partitions_with_folders(
        repartition_work(ranges, "file_path", "start"),
        _count_range_lines,
        _RANGE_SCHEMA,
        folder,
    )
    cumulative_window = Window.partitionBy("file_path").orderBy("start")
    line_offsets = line_counts.withColumn(
        "lines_before", F.sum("lines").over(cumulative_window) - col("lines")
    )
    return map_partitions_with_folders(
        repartition_work(line_offsets, "file_path", "start"),
        _read,
        _CHUNK_SCHEMA,
        folder,
    )


def _count_range_lines(ranges: Iterable[dict], folder: Folder) -> Iterator[dict]:
    """Count lines per range. A file's last range is not read, as no line offset depends on it."""
    for row in ranges:
        row = row if row["end"] == row["size"] else _read_chunk(row, folder)
        data = row.pop("file_bytes", b"")
        yield row | {
            "lines": data.count(b"\n") + data.count(b"\r") - data.count(b"\r\n")
        }


def _read(ranges: Iterable[dict], folder: Folder) -> Iterator[dict]:
    """Read each range, propagating line-counting errors as they invalidate later line numbers."""
    return (row if row["error"] else _read_chunk(row, folder) for row in ranges)


def _read_chunk(row: dict, folder: Folder) -> dict:
    try:
        return row | {"file_bytes": _read_range(folder, row)}
    except FILE_ERRORS as error:
        return row | {"error": f"{row['file_path']} cannot be read: {error}"}


def _read_range(folder: Folder, row: dict) -> bytes:
    if row["size"] is None:
        raise OSError("it is no regular file")
    with folder.open(row["file_path"]) as file:
        start, end = (
            _find_line_start(file, row[bound], row["size"])
            for bound in ("start", "end")
        )
        data = file.read_at(end - start, start)
    if len(data) != end - start:
        raise OSError("it is shorter than it was listed")
    folder.verify(row["file_path"], start, end)
    return data


def _find_line_start(file: pa.NativeFile, offset: int, file_size: int) -> int:
    """Return the start of the first line at or after ``offset``, or the file size if none."""
    if offset in (0, file_size):
        return offset
    for position in range(offset - 1, file_size, _SEARCH_BYTES):
        match = _LINE_END.search(file.read_at(_SEARCH_BYTES + 1, position))
        if match and match.start() < _SEARCH_BYTES:
            return min(position + match.end(), file_size)
    return file_size
