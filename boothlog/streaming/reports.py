"""Streaming tables built from the official vote count reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, zeroifnull

from boothlog.plans.turnout.official import REPORT_KEY, latest_report_agg
from boothlog.streaming.base import AggregatedTable


class LiveOfficialProgress(AggregatedTable):
    """Official count progress per state and round, with revisions superseding earlier reports.

    The stream keeps the latest report for each section. Per-state totals are computed at read
    time, because each revision would otherwise require a retraction from a running total.
    """

    source = "official_counts"
    key = REPORT_KEY

    def __init__(self, spark: SparkSession, base_dir: str, sections: DataFrame):
        super().__init__(spark, base_dir)
        self.sections = sections

    def aggregate(self, df: DataFrame) -> DataFrame:
        latest_vote_count = latest_report_agg()["votes_counted"]
        return df.groupBy(*REPORT_KEY).agg(latest_vote_count.alias("votes_counted"))

    def read(self) -> DataFrame:
        latest_reports = super().read().join(self.sections, "section_id")
        reported_totals = latest_reports.groupBy("uf", "turno").agg(
            count("votes_counted").alias("sections_reported"),
            zeroifnull(F.sum("votes_counted")).alias("official_votes"),
        )
        section_counts = self.sections.groupBy("uf").agg(
            count("*").alias("sections_total")
        )
        return reported_totals.join(section_counts, "uf").select(
            *("uf", "turno", "sections_reported", "sections_total"),
            (col("sections_reported") / col("sections_total")).alias("reported_share"),
            "official_votes",
        )
