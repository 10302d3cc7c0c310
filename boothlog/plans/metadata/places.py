"""Resolve each log's polling location, including logs with non-standard file names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    regexp_extract,
    struct,
    when,
)

from boothlog.functions.text import fix_mojibake
from boothlog.operators.folds import forward_fill
from boothlog.operators.units import GroupSpec
from boothlog.plans.logs import (
    FILE_NAME_TAGS,
    is_election_application,
    extract_file_name_tag,
    per_log,
)
from boothlog.sources.scratch import stage
from boothlog.vocabulary import ANNOUNCEMENTS


def log_places(log: DataFrame) -> DataFrame:
    """Return each log's municipality, zone and section.

    Values come from the file name, falling back to the last announced values.
    """
    message = when(is_election_application(), fix_mojibake(col("operation")))
    lines = log.select("log_file_name", "line_no", message.alias("message"))
    tag_values = {tag.name: tag.stated(col("message")) for tag in ANNOUNCEMENTS}
    return lines.groupBy("log_file_name").agg(
        *(
            coalesce(
                extract_file_name_tag(name),
                max_by(
                    tag_values[name], when(tag_values[name].isNotNull(), col("line_no"))
                ),
            ).alias(name)
            for name in FILE_NAME_TAGS
        )
    )


def link_logs_to_sections(log: DataFrame, sections: DataFrame) -> DataFrame:
    """Match each (state, log) pair to a registered section, recording the match rule in ``basis``.

    Prefer the ``announced`` section in effect for the most lines, then the section in the file
    ``name``. Unmatched logs get ``none``. Ties are broken by the lowest section ID.
    """
    join_keys = ["uf", "zona", "secao"]
    log_keys = ["uf", "log_file_name"]
    section = struct("section_id", "municipio", "zona", "secao")
    section_lookup = sections.select(*join_keys, section.alias("section"))
    line_counts = stage(_count_lines_per_section(log), "line-counts")
    sort_key = struct(isnull("section"), -col("count"), "section")
    announced_matches = (
        line_counts.join(section_lookup, join_keys, "left")
        .groupBy(*log_keys)
        .agg(
            count("section").alias("sections_announced"),
            min_by("section", sort_key).alias("announced"),
        )
    )
    file_name_codes = {
        name: regexp_extract("log_file_name", r"-([0-9]+)-([0-9]+)\.csv\z", group_index)
        for group_index, name in enumerate(join_keys[1:], start=1)
    }
    file_name_matches = (
        line_counts.withColumns(file_name_codes)
        .filter("secao != ''")
        .join(section_lookup, join_keys)
        .groupBy(*log_keys)
        .agg(F.min("section").alias("name"))
    )
    best_match = coalesce("announced", "name")
    basis = coalesce(
        *(when(isnotnull(x), x) for x in ("announced", "name")), lit("none")
    )
    return announced_matches.join(file_name_matches, log_keys, "left").select(
        *log_keys,
        best_match["section_id"].alias("section_id"),
        basis.alias("basis"),
        "sections_announced",
        *(best_match[name].alias(name) for name in FILE_NAME_TAGS),
    )


@per_log
def _count_lines_per_section(log: DataFrame, logs: GroupSpec) -> DataFrame:
    order = logs.by_position("line_no")
    tag_names = ["zona", "secao"]
    message = when(is_election_application(), col("operation"))
    tag_values = (
        tag.stated(message).alias(tag.name)
        for tag in ANNOUNCEMENTS
        if tag.name in tag_names
    )
    lines = order.distinct(log.select("uf", "log_file_name", "line_no", *tag_values))
    filled = order.scan(lines, **{name: forward_fill(col(name)) for name in tag_names})
    return filled.groupBy("uf", "log_file_name", *tag_names).count()
