"""Mine message templates from the logs, each with a regex that parses its messages.

Fields are inferred by three rules. A run of digits is a numeric field. A word that contains numbers
and repeats consecutively, as in a register dump, is a list field. A word becomes a wildcard when
several messages differ only in that word; this rule is applied until convergence. Mining runs on
distinct message shapes and finds those that differ in one word by hashing all their other words,
which avoids pairwise comparison. Variants in case, spacing or garbled accents are treated as the
same message, and the template uses the most frequent spelling.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_join,
    bool_or,
    call_function,
    col,
    concat,
    count,
    format_string,
    get,
    isnotnull,
    lit,
    lower,
    max_by,
    md5,
    posexplode,
    regexp_count,
    regexp_replace,
    replace,
    sequence,
    size,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from boothlog.functions.text import normalize_message
from boothlog.operators.joins import null_safe_join, salted_lookup_join
from boothlog.sources.scratch import stage

_NUMBER = "([0-9]+)"
_WORD = "([^ ]*)"


def learn_message_templates(log_df: DataFrame, min_variants: int = 3) -> DataFrame:
    """Return the template for each ``shape`` (a normalized, lowercased message, numbers masked).

    ``template`` is human-readable. ``pattern`` matches the full normalized message, ignoring case,
    and has ``field_count`` capture groups. ``row_count`` and ``example`` are computed per shape.
    """
    spellings = (
        log_df.filter(isnotnull("operation"))
        .groupBy("operation")
        .count()
        .withColumn("message", normalize_message(col("operation")))
        .groupBy(_to_message_pattern(col("message")).alias("spelling"))
        .agg(F.sum("count").alias("row_count"), F.min("message").alias("example"))
    )
    most_frequent = F.max(struct("row_count", "spelling", "example"))
    shapes = spellings.groupBy(lower("spelling").alias("shape")).agg(
        F.sum("row_count").alias("row_count"),
        most_frequent["example"].alias("example"),
        split(most_frequent["spelling"], " ").alias("words"),
    )
    shapes = stage(
        shapes.withColumn("words", _collapse_repeated_tokens(col("words"))), "shapes"
    )
    while True:
        templates = shapes.select("words").distinct()
        wildcards = stage(_find_variable_positions(templates, min_variants), "words")
        if wildcards.isEmpty():
            break
        masked = transform(
            "words", lambda word, i: when(i == col("at"), _WORD).otherwise(word)
        )
        shapes = (
            shapes.join(wildcards, "words", "left")
            .withColumn("words", masked)
            .drop("at")
        )
        shapes = stage(shapes, "shapes")

    body = array_join("words", " ")
    return shapes.select(
        "shape",
        array_join(transform("words", _format_template_token), " ").alias("template"),
        concat(lit(r"(?iu)\A"), body, lit(r"\z")).alias("pattern"),
        regexp_count(regexp_replace(body, r"\\.", ""), lit(r"\((?!\?)")).alias(
            "field_count"
        ),
        "row_count",
        "example",
    )


def discover_message_templates(log_df: DataFrame) -> DataFrame:
    """Return one row per mined template, with its row count and an example parsed into fields."""
    return (
        learn_message_templates(log_df)
        .groupBy("template", "pattern", "field_count")
        .agg(F.sum("row_count").alias("row_count"), F.min("example").alias("example"))
        .withColumn("example_fields", _fields(col("example")))
    )


def parse_messages(log_df: DataFrame, templates: DataFrame) -> DataFrame:
    """Return each line's template and ``fields``; both are null if no template matches its shape.

    Each distinct message is parsed only once. Lines carry just the message digest and are joined
    to the result with a salted join, because logs are heavily skewed towards a few messages.
    """
    df = log_df.filter(isnotnull("operation")).withColumn(
        "digest", unhex(md5("operation"))
    )
    messages = df.select("digest", "operation").distinct()
    messages = messages.select(
        "digest", normalize_message(col("operation")).alias("message")
    )
    parsed = messages.join(
        templates, lower(_to_message_pattern(col("message"))) == col("shape"), "left"
    )
    parsed = parsed.select(
        "digest", "template", _fields(col("message")).alias("fields")
    )
    lines = df.select("log_file_name", "line_no", "digest").distinct()
    return salted_lookup_join(lines, stage(parsed, "messages"), ["digest"]).drop(
        "digest"
    )


def _to_message_pattern(message: Column) -> Column:
    """Build a regex from the message, replacing each number with a numeric capture group."""
    escaped = regexp_replace(message, r"[\\^$.|?*+()\[\]{}]", r"\\$0")
    return regexp_replace(escaped, "[0-9]+", _NUMBER)


def _collapse_repeated_tokens(words: Column) -> Column:
    """Collapse each run of a repeated word with numbers into one variable-length capture group."""

    def collapse_token(word: Column, i: Column) -> Column:
        item = replace(word, lit(_NUMBER), lit("[0-9]+"))
        return (
            when(~word.contains(_NUMBER), word)
            .when(word == get(words, i - 1), None)
            .when(
                word == get(words, i + 1),
                format_string("(%s(?: %s(?![^ ]))++)", item, item),
            )
            .otherwise(word)
        )

    return array_compact(transform(words, collapse_token))


def _find_variable_positions(templates: DataFrame, min_variants: int) -> DataFrame:
    """Return the templates that can be generalized, with the best wildcard position as ``at``."""
    words = col("words")
    template_hash = aggregate(
        transform(words, lambda word, i: xxhash64(i, word)),
        lit(0).cast("long"),
        lambda checksum, value: checksum.bitwiseXOR(value),
    )
    # Two fixed words must remain, or short messages would all merge into one empty template.
    fixed_word_count = size(
        F.filter(words, lambda word: ~word.isin(_WORD, _NUMBER, ""))
    )
    positions = (
        templates.filter(fixed_word_count > 2)
        .select(template_hash.alias("whole"), "words")
        .select("whole", posexplode("words").alias("at", "word"))
        .withColumn("others", col("whole").bitwiseXOR(xxhash64("at", "word")))
    )
    is_wildcard = col("word") == _WORD
    variable_positions = (
        positions.groupBy("others", "at")
        .agg(count("*").alias("variants"), bool_or(is_wildcard).alias("is_field"))
        .filter((col("variants") >= min_variants) | col("is_field"))
    )
    best_positions = (
        null_safe_join(
            positions.filter(~is_wildcard), variable_positions, ["others", "at"]
        )
        .groupBy("whole")
        .agg(max_by("at", struct("variants", "at")).alias("at"))
    )
    return (
        templates.withColumn("whole", template_hash)
        .join(best_positions, "whole")
        .drop("whole")
    )


def _format_template_token(word: Column) -> Column:
    abbreviated = regexp_replace(word, r"(?s)\A\((.*)\(\?: .*\z", "$1...")
    masked = regexp_replace(abbreviated, r"\(\[0-9\]\+\)|\[0-9\]\+", "<num>")
    return when(word == _WORD, "<*>").otherwise(regexp_replace(masked, r"\\(.)", "$1"))


def _fields(message: Column) -> Column:
    groups = F.slice(sequence(lit(0), "field_count"), 2, col("field_count"))
    return transform(
        groups,
        lambda group: call_function("regexp_extract", message, col("pattern"), group),
    )
