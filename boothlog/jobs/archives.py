"""Extract logs from the nested archives published for each round and state.

``TURNO_UF.zip`` contains one ``NAME.logjez`` per terminal, itself a ZIP archive that stores the log
as ``logd.dat``. A single task lists each archive's members. Extraction is then distributed across
the cluster by member, so large states do not cause task skew.
"""

import hashlib
import logging
import lzma
import sys
import zlib
from collections.abc import Iterable, Iterator
from io import BytesIO
from itertools import groupby
from operator import itemgetter
from zipfile import BadZipFile, ZipFile

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, row_number

from boothlog.sources.raw_files import (
    FILE_ERRORS,
    Folder,
    map_partitions_with_folders,
    list_folder,
    repartition_work,
)
from boothlog.sources.scratch import stage

cloudpickle.register_pickle_by_value(sys.modules[__name__])
logger = logging.getLogger(__name__)

MEMBER_SUFFIX = ".logjez"
LOG_MEMBER = "logd.dat"

_ARCHIVE_NAME_PATTERN = r"\A[^/]*_[^/]*\.zip\z"
_FORMAT_ERRORS = (
    BadZipFile,
    EOFError,
    KeyError,
    RuntimeError,
    zlib.error,
    lzma.LZMAError,
)
_ARCHIVE_ERRORS = FILE_ERRORS + _FORMAT_ERRORS
_MEMBER_SCHEMA = "archive_name string, member_no bigint, file_path string, error string"
_REPORT_SCHEMA = "file_path string, archive_name string, outcome string, byte_count bigint, sha256 string"
_COPY_BUFFER_BYTES = 1 << 20


def unpack_archives(
    spark: SparkSession, archive_dir: str, output_dir: str
) -> DataFrame:
    """Extract each log to ``TURNO_UF/NAME.csv`` and return a row per log with size and checksum.

    The ``outcome`` is ``unpacked``, ``unreadable`` or ``duplicate`` (a later member with the same
    name, which is not written). Corrupt archives are logged and skipped without blocking the
    others. The job is idempotent.
    """
    archives = list_folder(spark, archive_dir).filter(
        col("file_path").rlike(_ARCHIVE_NAME_PATTERN)
    )
    archives = repartition_work(archives, "file_path")
    members = stage(
        map_partitions_with_folders(
            archives, _list_members, _MEMBER_SCHEMA, archive_dir
        ),
        "members",
    )
    for failure in members.dropna(subset="error").collect():
        logger.error(
            "Archive %s was not unpacked: %s", failure.archive_name, failure.error
        )

    dedup_window = Window.partitionBy("file_path").orderBy("member_no")
    members = members.dropna(subset="file_path").withColumn(
        "rank", row_number().over(dedup_window)
    )
    member_key = ("archive_name", "member_no")
    sorted_df = repartition_work(members, *member_key).sortWithinPartitions(*member_key)
    report = map_partitions_with_folders(
        sorted_df, _unpack_members, _REPORT_SCHEMA, archive_dir, output_dir
    )
    return stage(report, "unpacked")


def _list_members(archives: Iterable[dict], source: Folder) -> Iterator[dict]:
    for archive_name in map(itemgetter("file_path"), archives):
        try:
            with source.open(archive_name) as file, ZipFile(file) as archive:
                members = archive.namelist()
        except _ARCHIVE_ERRORS as error:
            yield {"archive_name": archive_name, "error": str(error)}
            continue
        for member_no, member in enumerate(members):
            if member.endswith(MEMBER_SUFFIX):
                stem = member.rpartition("/")[2].removesuffix(MEMBER_SUFFIX)
                path = f"{archive_name.removesuffix('.zip')}/{stem}.csv"
                yield {
                    "archive_name": archive_name,
                    "member_no": member_no,
                    "file_path": path,
                }


def _unpack_members(
    members: Iterable[dict], source: Folder, target: Folder
) -> Iterator[dict]:
    for archive_name, rows in groupby(members, itemgetter("archive_name")):
        with source.open(archive_name) as file, ZipFile(file) as archive:
            for row in rows:
                if row["rank"] > 1:
                    yield row | {"outcome": "duplicate"}
                else:
                    yield row | _unpack_member(
                        archive, row["member_no"], target, row["file_path"]
                    )


def _unpack_member(archive: ZipFile, member_no: int, target: Folder, path: str) -> dict:
    """Extract a log, reading it fully first so write errors are not mistaken for corrupt input."""
    digest, byte_count = hashlib.sha256(), 0
    try:
        inner_archive = ZipFile(BytesIO(archive.read(archive.infolist()[member_no])))
        for chunk in _read_log_chunks(inner_archive):
            digest.update(chunk)
            byte_count += len(chunk)
    except _ARCHIVE_ERRORS:
        return {"outcome": "unreadable"}
    with target.create(path) as output:
        output.writelines(_read_log_chunks(inner_archive))
    return {
        "outcome": "unpacked",
        "byte_count": byte_count,
        "sha256": digest.hexdigest(),
    }


def _read_log_chunks(inner_archive: ZipFile) -> Iterator[bytes]:
    with inner_archive.open(LOG_MEMBER) as log_file:
        while chunk := log_file.read(_COPY_BUFFER_BYTES):
            yield chunk
