"""The three-stage pipeline from raw text files to per-vote statistics."""

import logging
import uuid
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from boothlog.plans.quality.losses import repair_garbled_logs
from boothlog.plans.votes.extraction import extract_votes
from boothlog.plans.votes.statistics import vote_statistics
from boothlog.sources import folders
from boothlog.sources.datasets import STATISTICS, TYPED_LOG, VOTES
from boothlog.sources.delivery import list_directories, read_lines
from boothlog.sources.parsing import parse_typed_log

logger = logging.getLogger(__name__)

_RUN_ID_FILE = "_RUN_ID"
_SPARK_ERRORS = (PySparkException, Py4JJavaError)


@dataclass
class ConversionResult:
    """The converted directories and the error message for each failed directory."""

    converted: list[str] = field(default_factory=list)
    failed: dict[str, str] = field(default_factory=dict)


def convert_delivery(
    spark: SparkSession, delivery: str, typed_dir: str, replace_all: bool = False
) -> ConversionResult:
    """Convert each ``TURNO_UF`` directory of a delivery to its partition of the typed log.

    Each directory overwrites its partition. Partitions absent from the delivery are preserved
    unless ``replace_all`` is set. All directories are converted in one Spark job. If that fails,
    they are retried individually, so a failing directory is reported without blocking the others.
    """
    result = ConversionResult()

    def convert_directories(lines: DataFrame, directory_names: list[str]) -> None:
        typed_df = parse_typed_log(lines)
        if replace_all and not result.converted:
            TYPED_LOG.write(typed_df, typed_dir)
        else:
            TYPED_LOG.replace_partitions(
                typed_df,
                typed_dir,
                lambda part: f"{part['turno']}_{part['uf']}" in directory_names,
            )
        result.converted += directory_names

    directories = list_directories(spark, delivery)
    try:
        convert_directories(read_lines(spark, delivery), directories)
        return result
    except _SPARK_ERRORS as error:
        if not directories:
            raise
        logger.warning(
            "Converting %s at once failed, trying each directory: %s", delivery, error
        )

    for directory in directories:
        try:
            convert_directories(read_lines(spark, delivery, directory), [directory])
        except _SPARK_ERRORS as error:
            logger.error("Directory %s was not converted: %s", directory, error)
            result.failed[directory] = str(error)
    return result


def write_votes(
    spark: SparkSession,
    typed_dir: str,
    votes_dir: str,
    strict: bool = False,
    repair: bool = False,
) -> None:
    """Extract votes from the typed log and write them partitioned by round, state and zone.

    ``strict`` is passed to :func:`extract_votes`. ``repair`` first fixes mojibake in UTF-8 files.
    """
    log = TYPED_LOG.read(spark, typed_dir)
    if repair:
        log = repair_garbled_logs(log)
    VOTES.write(extract_votes(log, strict=strict), votes_dir)


def write_statistics(spark: SparkSession, votes_dir: str, statistics_dir: str) -> None:
    """Write one row of statistics for each extracted vote."""
    STATISTICS.write(
        vote_statistics(VOTES.read(spark, votes_dir), stored=True), statistics_dir
    )


@dataclass(frozen=True)
class StageFolders:
    """Output directories of the pipeline stages."""

    typed_log: str
    votes: str
    statistics: str

    @classmethod
    def below(cls, root: str) -> "StageFolders":
        """Build the three output paths under ``root``."""
        return cls(f"{root}/typed_log", f"{root}/votes", f"{root}/statistics")


def run_all_stages(
    spark: SparkSession, delivery: str, output_dir: str, resume: bool = False
) -> ConversionResult:
    """Run the full pipeline on a delivery, overwriting previous output under ``output_dir``.

    On completion, each stage writes a marker file containing the run ID. With ``resume``, stages
    marked by the last run are skipped. Partial or stale output has no matching marker.
    """
    stage_dirs = StageFolders.below(output_dir)
    run_id = resume and folders.read_marker(
        spark, f"{stage_dirs.typed_log}/{_RUN_ID_FILE}"
    )

    conversion = ConversionResult()
    if not run_id:
        if not folders.exists(spark, delivery):
            raise FileNotFoundError(delivery)
        run_id = uuid.uuid4().hex
        conversion = convert_delivery(
            spark, delivery, stage_dirs.typed_log, replace_all=True
        )
        if conversion.failed and not conversion.converted:
            return conversion
        if not conversion.failed:
            folders.write_marker(
                spark, f"{stage_dirs.typed_log}/{_RUN_ID_FILE}", run_id
            )

    for run_stage, source_dir, target_dir in (
        (write_votes, stage_dirs.typed_log, stage_dirs.votes),
        (write_statistics, stage_dirs.votes, stage_dirs.statistics),
    ):
        if folders.read_marker(spark, f"{target_dir}/{_RUN_ID_FILE}") != run_id:
            run_stage(spark, source_dir, target_dir)
            folders.write_marker(spark, f"{target_dir}/{_RUN_ID_FILE}", run_id)
    return conversion
