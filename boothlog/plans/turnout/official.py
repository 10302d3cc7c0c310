"""Reconciliation of logged votes with the counting authority's published turnout."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    countDistinct,
    count_if,
    greatest,
    lit,
    struct,
    when,
)

from boothlog.plans.turnout.register import SECTION_COLUMN_MAPPING

REPORT_KEY = ("section_id", "turno")

# Percentage of official votes that message-based log segmentation is expected to miss.
EXPECTED_MISSED_PERCENT = 3


def latest_report_agg() -> Column:
    """Build an aggregate that selects the latest report, breaking ties by highest report ID."""
    return F.max(struct("published_at", "report_id", "votes_counted"))


def current_official_counts(reports: DataFrame) -> DataFrame:
    """Return the latest report and the distinct report count for each section and round."""
    return (
        reports.groupBy(*REPORT_KEY)
        .agg(
            latest_report_agg().alias("current"),
            countDistinct("report_id").alias("reports"),
        )
        .select(
            *REPORT_KEY,
            *("current.report_id", "current.votes_counted", "current.published_at"),
            "reports",
        )
    )


def reconcile_official_counts(
    summary: DataFrame, official_counts: DataFrame, sections: DataFrame
) -> DataFrame:
    """Compare logged and official vote counts for every section and round in either source."""
    logged = summary.select(
        col("NR_TURNO").cast("int").alias("turno"),
        *(
            col(source).alias(target)
            for target, source in SECTION_COLUMN_MAPPING.items()
        ),
        col("votes").alias("logged_votes"),
    )
    official = (
        official_counts.filter(col("votes_counted").isNotNull())
        .join(sections, "section_id")
        .withColumn("official_votes", col("votes_counted").cast("long"))
        .select("turno", *SECTION_COLUMN_MAPPING, "official_votes")
    )
    difference = col("logged_votes") - col("official_votes")
    outcome = (
        when(col("logged_votes").isNull(), "no_log")
        .when(col("official_votes").isNull(), "no_official")
        .when(difference < 0, "fewer")
        .when(difference > 0, "more")
        .otherwise("equal")
    )
    joined = logged.join(official, ["turno", *SECTION_COLUMN_MAPPING], "full")
    return joined.withColumns({"difference": difference, "outcome": outcome})


def capture_rate_by_state(reconciled: DataFrame) -> DataFrame:
    """Compute the share of official votes missing from the logs, per state and round.

    A surplus in one section does not offset missing votes in another.
    """
    has_log = col("logged_votes").isNotNull()

    def sum_if_logged(value: Column) -> Column:
        return F.sum(when(has_log, value).otherwise(0))

    state_totals = (
        reconciled.filter(col("official_votes").isNotNull())
        .groupBy("turno", "uf")
        .agg(
            count("*").alias("sections"),
            count_if(has_log).alias("sections_with_log"),
            sum_if_logged(col("official_votes")).alias("official_votes"),
            sum_if_logged(col("logged_votes")).alias("logged_votes"),
            sum_if_logged(greatest(-col("difference"), lit(0))).alias("missed_votes"),
        )
    )
    missed_votes = col("missed_votes")
    official_votes = when(col("official_votes") > 0, col("official_votes"))
    return state_totals.withColumns(
        {
            "missed_share": missed_votes / official_votes,
            "as_expected": 100 * missed_votes
            <= EXPECTED_MISSED_PERCENT * official_votes,
        }
    )
