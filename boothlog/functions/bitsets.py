"""Bitset aggregates for counting distinct lines without shuffling individual rows.

Each 64-bit word represents 64 consecutive line numbers, one per bit. Grouping by word index
deduplicates rows during map-side aggregation and eliminates most of the shuffle volume.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    lit,
    shiftright,
    when,
)


def word_index(position: Column) -> Column:
    """Return a position's 64-bit word index, the grouping key for the aggregates below."""
    return shiftright(position, 6)


def bitset_agg(position: Column, condition: Column | None = None) -> Column:
    """Aggregate the positions of rows matching ``condition`` into a 64-bit bitset."""
    bit = call_function(
        "shiftleft", lit(1).cast("long"), position.bitwiseAND(63).cast("int")
    )
    return bit_or(bit if condition is None else when(condition, bit).otherwise(0))


def count_distinct_positions(
    position: Column, condition: Column | None = None
) -> Column:
    """Count the distinct positions matching ``condition`` within a word-index group."""
    return bit_count(bitset_agg(position, condition))
