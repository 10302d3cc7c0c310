"""Column expressions for parsing, classifying and normalizing free-text log messages."""

import operator
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    create_map,
    encode,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    trim,
    try_element_at,
    try_validate_utf8,
    when,
)


@dataclass(frozen=True)
class MessageField:
    """A message field extracted by a single-group regex, guarded by a cheap keyword check."""

    name: str
    keyword: str
    pattern: str

    def announced(self, message: Column) -> Column:
        """Extract the value. Return ``''`` if only the keyword matches, or null if it is absent."""
        return when(
            message.contains(self.keyword), regexp_extract(message, self.pattern, 1)
        )

    def stated(self, message: Column) -> Column:
        """Return the non-empty extracted value or null, ignoring keyword-only matches."""
        return empty_as_null(self.announced(message))


def empty_as_null(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR, returning false if there are none."""
    return reduce(operator.or_, conditions, lit(False))


def contains_any_keyword(message: Column, fields: Iterable[MessageField]) -> Column:
    """Return whether the message contains the keyword of any of the given fields."""
    return any_of(message.contains(field.keyword) for field in fields)


def classify(
    value: Column,
    rules: Mapping[str | int, Iterable[str]],
    default: str | int | None = None,
) -> Column:
    """Return the label of the first rule that contains ``value``, or ``default`` if none does."""
    labels = {
        member: label
        for label, members in reversed(rules.items())
        for member in members
    }
    lookup_map = create_map(*(lit(item) for entry in labels.items() for item in entry))
    label = try_element_at(lookup_map, value)
    return label if default is None else coalesce(label, lit(default))


def mask_numbers(message: Column | str) -> Column:
    """Replace each sequence of digits in the message with ``#``."""
    return regexp_replace(message, "[0-9]+", "#")


def fix_mojibake(text: Column) -> Column:
    """Repair UTF-8 text decoded as ISO-8859-1, where each accented letter became two characters.

    Text whose ISO-8859-1 bytes are not valid UTF-8 was decoded correctly and is left unchanged.
    """
    is_candidate = (text.contains("Ã") | text.contains("Â")) & ~text.rlike(
        r"[^\x00-\xFF]"
    )
    decoded = try_validate_utf8(
        encode(when(is_candidate, text), "ISO-8859-1").cast("string")
    )
    return coalesce(decoded, text)


def normalize_message(message: Column) -> Column:
    """Repair mojibake, collapse whitespace to single spaces and trim the message."""
    # Replace standalone non-breaking spaces first: they fail UTF-8 validation and prevent repair.
    repaired = fix_mojibake(regexp_replace(message, r"\xA0(?<![\x80-\xFF]\xA0)", " "))
    return trim(regexp_replace(repaired, r"[\s\xA0]+", " "))
