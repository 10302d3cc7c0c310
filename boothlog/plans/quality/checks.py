"""Validation rules for the extracted votes and their statistics."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    lit,
    size,
    sort_array,
    when,
)

from boothlog.functions.clock import seconds_between
from boothlog.plans.logs import is_step_message
from boothlog.plans.votes.extraction import ANNOUNCED_SECTION_KEY
from boothlog.plans.votes.statistics import SECTION_KEY

MAX_VOTES_PER_SECTION = 500


def check_votes_per_section(
    statistics: DataFrame, limit: int = MAX_VOTES_PER_SECTION
) -> DataFrame:
    """Check that each section has at most ``limit`` votes per round, including incomplete ones."""
    vote_count = count("*")
    return statistics.groupBy(*SECTION_KEY).agg(
        vote_count.alias("votes"), (vote_count <= limit).alias("passed")
    )


def check_time_bound(statistics: DataFrame) -> DataFrame:
    """Check per section and round that total vote time fits between the first and last event."""
    sections = statistics.groupBy(*SECTION_KEY).agg(
        F.min("DT_INICIO_VOTO").alias("DT_INICIO_VOTO"),
        F.max("DT_FIM_VOTO").alias("DT_FIM_VOTO"),
        F.sum("TEMPO_TOTAL").alias("TEMPO_TOTAL"),
    )
    elapsed_seconds = seconds_between("DT_INICIO_VOTO", "DT_FIM_VOTO")
    is_within_bound = coalesce(col("TEMPO_TOTAL") <= elapsed_seconds, lit(True))
    return sections.withColumns(
        {"MAX_TIME_POSSIBLE": elapsed_seconds, "passed": is_within_bound}
    )


def check_one_marker_per_vote(votes: DataFrame) -> DataFrame:
    """Return the votes with no completion message (``open``) or with several (``multiple``)."""
    marker_count = count_if(is_step_message("DONE"))
    return (
        votes.groupBy("turno", "log_file_name", "vote_local_id")
        .agg(
            marker_count.alias("markers"),
            when(marker_count == 0, "open").otherwise("multiple").alias("problem"),
            count("*").alias("row_count"),
            F.min("datetime").alias("first_at"),
            F.max("datetime").alias("last_at"),
        )
        .filter(col("markers") != 1)
    )


def unattributed_rows(votes: DataFrame) -> DataFrame:
    """Return the extracted rows for which no round was announced."""
    return votes.filter(col("turno").isNull()).select(
        "turno",
        "uf",
        "log_file_name",
        "datetime",
        "operation",
        "zona",
        "secao",
        "vote_local_id",
    )


def quality_report(votes: DataFrame, statistics: DataFrame) -> DataFrame:
    """Return one result per check. Each input is read twice, so both should be materialised."""
    violations = {
        "votes_per_section": check_votes_per_section(statistics).filter("NOT passed"),
        "time_bound": check_time_bound(statistics).filter("NOT passed"),
        "one_marker_per_vote": check_one_marker_per_vote(votes),
        "round_attributed": unattributed_rows(votes),
    }
    counts = [
        df.agg(lit(name).alias("check_name"), count("*").alias("violations"))
        for name, df in violations.items()
    ]
    return reduce(DataFrame.unionByName, counts).withColumn(
        "passed", col("violations") == 0
    )


def section_file_collisions(votes: DataFrame) -> DataFrame:
    """Find sections with multiple source files and count the votes merged by ID collisions."""
    attributed = votes.filter(
        (col("turno") != "") & (col("zona") != "") & (col("secao") != "")
    )
    file_votes = attributed.select(
        *ANNOUNCED_SECTION_KEY, "log_file_name", "vote_local_id"
    ).distinct()
    # One pass computes both subtotals: a row per file, and a row per vote ID with its file count.
    subtotals = file_votes.groupingSets(
        [
            [*ANNOUNCED_SECTION_KEY, "log_file_name"],
            [*ANNOUNCED_SECTION_KEY, "vote_local_id"],
        ],
        *file_votes.columns,
    ).count()
    files_per_id = when(col("vote_local_id").isNotNull(), col("count"))
    return (
        subtotals.groupBy(*ANNOUNCED_SECTION_KEY)
        .agg(
            sort_array(collect_list("log_file_name")).alias("log_file_names"),
            F.sum(files_per_id).alias("file_votes"),
            count(files_per_id).alias("merged_votes"),
            count_if(files_per_id > 1).alias("colliding_ids"),
        )
        .filter(size("log_file_names") > 1)
    )
