"""Split an ordered group into segments at marker rows. Each function returns a fold for ``scan``."""

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from boothlog.functions.clock import seconds_between
from boothlog.operators.folds import Fold, previous_value, running_count


def segment_closed_by(is_marker: Column) -> Fold:
    """Number segments from 0, with each marker as the last row of its segment."""
    return running_count(is_marker).then(
        lambda count: count - when(is_marker, 1).otherwise(0)
    )


def segment_opened_by(is_marker: Column) -> Fold:
    """Number segments from 1, each starting at a marker; rows before the first marker get null."""
    return running_count(is_marker).then(lambda count: when(count > 0, count))


def alternating_number(is_marker: Column) -> Fold:
    """Number marker rows 1, 2, 1, 2 and so on; other rows get null."""
    return running_count(is_marker).then(
        lambda count: when(is_marker, 2 - count % 2).cast("int")
    )


def seconds_since_previous(time_col: str) -> Fold:
    """Compute seconds since the previous row; null for the first row or if either time is null."""
    return previous_value(col(time_col)).then(
        lambda prev: seconds_between(prev, time_col)
    )
