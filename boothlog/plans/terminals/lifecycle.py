"""Chain-of-custody audit for each poll opening."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, regexp_extract, when

from boothlog import vocabulary
from boothlog.functions.text import any_of, empty_as_null
from boothlog.operators.folds import forward_fill, previous_value
from boothlog.operators.units import GroupSpec
from boothlog.plans.logs import apply_per_log

_SELF_TESTS = {f"test{n}": text for n, text in enumerate(vocabulary.SELF_TEST_MESSAGES)}


def audit_terminal_lifecycle(log: DataFrame) -> DataFrame:
    """Return one row per poll opening with the surrounding lifecycle events from any application.

    ``passed`` is true if the terminal was sealed and ran all self-tests since its last load,
    printed its report since the previous opening, and recorded a result before the next opening.
    """
    message = col("operation")
    line_no = col("line_no")

    def extract_number(pattern: str) -> Column:
        return empty_as_null(regexp_extract(message, rf"\A{pattern}\z", 1))

    event_columns = {
        "open_line": when(message == vocabulary.OPENING_MESSAGE, line_no),
        "load_line": when(extract_number(vocabulary.LOAD_PATTERN).isNotNull(), line_no),
        "report_line": when(message == vocabulary.OPENING_REPORT_MESSAGE, line_no),
        "seal_no": extract_number(vocabulary.SEAL_PATTERN),
        "medium": extract_number(vocabulary.RESULT_PATTERN),
        **{name: when(message == text, line_no) for name, text in _SELF_TESTS.items()},
    }
    lines = log.withColumns(event_columns).filter(any_of(map(isnotnull, event_columns)))
    return apply_per_log(
        lines.select("log_file_name", "line_no", "datetime", *event_columns),
        _audit_openings,
    )


def _audit_openings(lines: DataFrame, logs: GroupSpec) -> DataFrame:
    forward = logs.by_position("line_no")
    backward = logs.by_position("line_no", backward=True)
    with_prior_events = forward.scan(
        forward.distinct(lines),
        opened_before=forward_fill(col("open_line"), inclusive=False),
        seal_line=forward_fill(when(isnotnull("seal_no"), col("line_no"))),
        **{
            n: forward_fill(col(n))
            for n in ("load_line", "report_line", "seal_no", *_SELF_TESTS)
        },
    )
    # After filtering to openings and results, an opening's result is the next row, if it has one.
    with_result = backward.scan(
        with_prior_events.filter("open_line IS NOT NULL OR medium IS NOT NULL"),
        result_medium=previous_value(col("medium")),
    )

    def is_after_load(line_column: str) -> Column:
        return (col(line_column) > col("load_line")).eqNullSafe(True)

    seal_no = when(is_after_load("seal_line"), col("seal_no"))
    self_test_count = sum(is_after_load(name).cast("int") for name in _SELF_TESTS)
    has_report = coalesce(
        col("report_line") > col("opened_before"), isnotnull("report_line")
    )
    has_seal_and_result = seal_no.isNotNull() & isnotnull("result_medium")
    return with_result.filter(isnotnull("open_line")).select(
        "log_file_name",
        "open_line",
        col("datetime").alias("opened_at"),
        "load_line",
        seal_no.alias("seal_no"),
        self_test_count.alias("self_tests"),
        has_report.alias("report_printed"),
        "result_medium",
        (
            has_seal_and_result & has_report & (self_test_count == len(_SELF_TESTS))
        ).alias("passed"),
    )
