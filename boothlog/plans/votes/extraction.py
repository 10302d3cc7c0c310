"""Vote segmentation by terminal timestamp, used as the input to the vote statistics."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, isnotnull, isnull, when

from boothlog import schemas
from boothlog.functions.text import empty_as_null, contains_any_keyword
from boothlog.operators.folds import forward_fill
from boothlog.operators.segments import segment_closed_by, segment_opened_by
from boothlog.operators.units import GroupSpec, apply_per_group
from boothlog.plans.logs import (
    is_step_in,
    is_election_application,
    is_vote_message,
    step_to_message,
    per_log,
    is_step_message,
    step_name,
)
from boothlog.vocabulary import ANNOUNCEMENTS

ANNOUNCED_SECTION_KEY = ("turno", "uf", "zona", "secao")


@per_log
def extract_votes(log: DataFrame, logs: GroupSpec, strict: bool = False) -> DataFrame:
    """Extract vote messages from a typed log, adding the vote number and forward-filled metadata.

    A completion message ends its vote, and votes are numbered from 0 in each log. The round comes
    from the log's announcements rather than the directory, because one log can span both rounds.

    By default, rows with the same timestamp are window peers, so a row that ties with a completion
    is assigned to the next vote, and a false-positive announcement match blanks the metadata value.
    With ``strict``, line numbers break ties, rows are deduplicated and false positives are ignored.
    """
    message = col("operation")
    # Shuffle only the short step name and the announced values instead of the full messages.
    lines = log.filter(
        is_election_application()
        & (is_vote_message() | contains_any_keyword(message, ANNOUNCEMENTS))
    ).select(
        *("log_file_name", "uf", "line_no", "datetime"),
        step_name().alias("step"),
        *(
            (tag.stated(message) if strict else tag.announced(message)).alias(tag.name)
            for tag in ANNOUNCEMENTS
        ),
    )
    lines = logs.gather(lines)
    logs = logs.within("uf")

    folds = {tag.name: forward_fill(col(tag.name)) for tag in ANNOUNCEMENTS}
    folds["vote_local_id"] = segment_closed_by(is_step_in("DONE"))
    if strict:
        ordering = logs.by_time("datetime", "line_no")
        votes = ordering.scan(ordering.distinct(lines), **folds).filter(
            isnotnull("step")
        )
    else:
        announcement_line_no = when(isnull("step"), col("line_no"))
        votes = logs.by_instant("datetime", announcement_line_no).scan(lines, **folds)

    # Round and zone are partition columns, and partition values cannot be empty strings.
    output_columns = {name: empty_as_null(name) for name in ("turno", "zona")}
    output_columns["operation"] = step_to_message(col("step"))
    return votes.withColumns(output_columns).select(*schemas.VOTES.names)


@per_log
def completed_vote_rows(votes: DataFrame, logs: GroupSpec) -> DataFrame:
    """Filter extracted rows to votes with exactly one completion message."""
    vote_groups = logs.within("turno", "vote_local_id")
    with_counts = vote_groups.with_totals(
        votes, completions=count_if(is_step_message("DONE"))
    )
    return with_counts.filter(col("completions") == 1).drop("completions")


def segment_by_start_marker(votes: DataFrame) -> DataFrame:
    """Segment each section's extracted rows by the vote start marker, across all of its files.

    ``voto_id`` starts at 1 and is null until the section's terminal first waits for a voter.
    """

    def assign_vote_ids(df: DataFrame, section_groups: GroupSpec) -> DataFrame:
        return section_groups.by_instant("datetime").scan(
            df, voto_id=segment_opened_by(is_step_message("AWAIT"))
        )

    vote_rows = votes.select(
        *ANNOUNCED_SECTION_KEY, "log_file_name", "datetime", "operation"
    )
    return apply_per_group(vote_rows, ANNOUNCED_SECTION_KEY, assign_vote_ids)
