"""Terminal health and usage by serial number, aggregated across logs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    countDistinct,
    isnotnull,
    lit,
    nullif,
    regexp_extract,
    to_date,
)

from boothlog import vocabulary
from boothlog.functions.bitsets import count_distinct_positions, word_index
from boothlog.functions.text import empty_as_null
from boothlog.operators.components import connected_components
from boothlog.operators.joins import null_safe_join
from boothlog.plans.logs import is_error
from boothlog.sources.scratch import stage

_ZONE_SECTION_PATTERN = r"(-[0-9]+-[0-9]+)\.csv\z"


def terminal_fleet_health(log: DataFrame, terminals: DataFrame) -> DataFrame:
    """Count lines, alerts and errors per logged serial and join the terminal inventory."""
    line_no = col("line_no")
    is_alert = col("operation_label") == vocabulary.ALERT_LEVEL
    partial_counts = (
        log.filter(isnotnull("some_id"))
        .groupBy(
            "some_id",
            "log_file_name",
            to_date("datetime").alias("day"),
            word_index(line_no),
        )
        .agg(
            count_distinct_positions(line_no).alias("line_count"),
            count_distinct_positions(line_no, is_alert).alias("alerts"),
            count_distinct_positions(line_no, is_error()).alias("errors"),
        )
    )
    serial_totals = partial_counts.groupBy("some_id").agg(
        countDistinct("log_file_name").alias("log_count"),
        *(F.sum(name).alias(name) for name in ("line_count", "alerts", "errors")),
        countDistinct("day").alias("active_days"),
    )
    return serial_totals.join(
        terminals, col("some_id") == col("serial_no"), "left"
    ).select(
        "some_id",
        isnotnull("serial_no").alias("in_inventory"),
        *("model_name", "made_year", "log_count", "line_count", "alerts", "errors"),
        (1000 * col("errors") / col("line_count")).alias("errors_per_1000"),
        "active_days",
    )


def terminal_section_groups(log: DataFrame) -> DataFrame:
    """Group sections into connected components linked by shared or relocated terminals.

    Sections are parsed from the file names. The placeholder serial creates no edges.
    """
    zone_section = empty_as_null(
        regexp_extract("log_file_name", _ZONE_SECTION_PATTERN, 1)
    )
    serial = nullif("some_id", lit(vocabulary.PLACEHOLDER_SERIAL))
    files = log.select("uf", "log_file_name", "some_id").distinct()
    deployments = files.select(
        concat("uf", zone_section).alias("section_code"), serial.alias("serial")
    )
    # Filter after staging so that predicate pushdown does not run the regex on every log row.
    deployments = stage(deployments, "terminal-uses").filter(isnotnull("section_code"))

    # An edge from each section to its terminal's lowest section code avoids generating all pairs.
    with_serial = deployments.filter(isnotnull("serial"))
    min_sections = with_serial.groupBy("serial").agg(
        F.min("section_code").alias("home")
    )
    edges = null_safe_join(with_serial, min_sections, ["serial"]).select(
        "section_code", "home"
    )
    roots = connected_components(edges).toDF("section_code", "root")

    grouped = deployments.join(roots, "section_code", "left").withColumn(
        "group_code", coalesce("root", "section_code")
    )
    group_sizes = grouped.groupBy("group_code").agg(
        countDistinct("section_code").alias("group_sections"),
        countDistinct("serial").alias("group_serials"),
    )
    sections = grouped.select("section_code", "group_code").distinct()
    return null_safe_join(sections, group_sizes, ["group_code"])
