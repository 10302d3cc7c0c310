"""List, read and write raw files on executors using PyArrow file systems.

Spark's built-in file sources skip empty files and names starting with a dot or an underscore,
and its text source strips byte order marks. Every file and byte of a delivery must be accounted for.
"""

import re
import struct
import sys
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager, suppress

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from boothlog.session import shuffle_partitions
from boothlog.sources import folders

# Pickle this module by value so the library does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FILE_ERRORS = (OSError, ValueError, pa.ArrowException)

_BATCH_BYTES = 8 << 20
_ROW_BYTES = 256
_CHECKSUM_NAME = re.compile(r"(.*/|)\.([^/]+)\.crc", re.DOTALL)


class Folder:
    """Provides access to the files under a root URI by relative path."""

    def __init__(self, uri: str):
        self._file_system, root = FileSystem.from_uri(uri)
        self._root = root.rstrip("/")

    def entries(
        self, directory: str = "", recursive: bool = False
    ) -> dict[str, FileInfo]:
        """List a directory's entries, excluding Hadoop checksum sidecar files."""
        selector = FileSelector(
            f"{self._root}/{directory}".rstrip("/"), recursive=recursive
        )
        file_infos = self._file_system.get_file_info(selector)
        info_by_path = {info.path[len(self._root) + 1 :]: info for info in file_infos}
        return {
            path: info
            for path, info in info_by_path.items()
            if not (match := _CHECKSUM_NAME.fullmatch(path))
            or match[1] + match[2] not in info_by_path
        }

    def open(self, path: str) -> pa.NativeFile:
        """Open a file for random-access reads."""
        return self._file_system.open_input_file(f"{self._root}/{path}")

    def verify(self, path: str, start: int, end: int) -> None:
        """Verify a byte range against the file's CRC sidecar, if any. Raise OSError on mismatch."""
        directory, slash, name = path.rpartition("/")
        try:
            crc_file = self.open(f"{directory}{slash}.{name}.crc")
        except FILE_ERRORS:
            return
        with crc_file, self.open(path) as data_file:
            magic, block_size = struct.unpack(">4si", crc_file.read(8).ljust(8))
            if magic != b"crc\0" or block_size <= 0:
                return
            first_block = start // block_size
            num_blocks = -(-end // block_size) - start // block_size
            data = data_file.read_at(num_blocks * block_size, first_block * block_size)
            crcs = [
                zlib.crc32(data[i : i + block_size])
                for i in range(0, num_blocks * block_size, block_size)
            ]
            if crc_file.read_at(4 * num_blocks, 8 + 4 * first_block) != struct.pack(
                f">{num_blocks}I", *crcs
            ):
                raise OSError("its bytes do not match their checksums")

    @contextmanager
    def create(self, path: str) -> Iterator[pa.NativeFile]:
        """Write to a temp file and rename it on success, so task failures and retries are safe."""
        directory = f"{self._root}/{path}".rpartition("/")[0]
        temp_path = f"{directory}/.{uuid.uuid4().hex}"
        self._file_system.create_dir(directory)
        try:
            with self._file_system.open_output_stream(temp_path) as output_stream:
                yield output_stream
            self._file_system.move(temp_path, f"{self._root}/{path}")
        except BaseException:
            with suppress(*FILE_ERRORS):
                self._file_system.delete_file(temp_path)
            raise


def is_arrow_supported(spark: SparkSession, folder: str) -> bool:
    """Check whether Arrow supports the folder's file system (local, HDFS, S3, GCS or Azure)."""
    try:
        Folder(_to_arrow_uri(spark, folder))
    except FILE_ERRORS:
        return False
    return True


def map_partitions_with_folders(
    df: DataFrame, func: Callable[..., Iterable[dict]], schema_ddl: str, *paths: str
) -> DataFrame:
    """Apply ``func(rows, *folders)`` to each partition. Input and output rows are dictionaries."""
    uris = [_to_arrow_uri(df.sparkSession, path) for path in paths]
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        buffer = []
        buffer_bytes = 0
        for result in func(rows, *map(Folder, uris)):
            buffer.append(result)
            buffer_bytes += _ROW_BYTES + sum(
                len(v) for v in result.values() if isinstance(v, bytes)
            )
            if buffer_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffer_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(process_partition, schema_ddl)


def repartition_work(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition small but expensive rows with an explicit count to prevent AQE coalescing."""
    return df.repartition(shuffle_partitions(df.sparkSession), *keys)


def list_folder(
    spark: SparkSession, folder: str, directory: str | None = None
) -> DataFrame:
    """Recursively list ``file_path, size`` for the files in a folder or one of its subdirectories.

    Directories are listed on the executors. ``size`` is null for entries that are not regular files.
    """
    names = [directory] if directory else ["", *list_subfolders(spark, folder)]

    def list_files(rows: Iterable[dict], root: Folder) -> Iterator[dict]:
        for row in rows:
            for path, info in root.entries(
                row["name"], recursive=bool(row["name"])
            ).items():
                if info.type != FileType.Directory:
                    yield {"file_path": path, "size": info.size}

    directories_df = spark.createDataFrame(pa.table({"name": names}))
    return map_partitions_with_folders(
        directories_df, list_files, "file_path string, size bigint", folder
    )


def list_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's immediate subdirectories."""
    entries = Folder(_to_arrow_uri(spark, folder)).entries()
    return sorted(
        name for name, info in entries.items() if info.type == FileType.Directory
    )


def _to_arrow_uri(spark: SparkSession, folder: str) -> str:
    return re.sub(r"\As3[an]:", "s3:", folders.to_uri(spark, folder))
