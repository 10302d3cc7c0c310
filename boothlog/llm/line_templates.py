"""Remove lines that recur across documents, even when their variable fields differ.

Lines are parsed with a fixed-depth tree, as in He et al., "Drain: An Online Log Parsing Approach
with Fixed Depth Tree" (2017), but using frequency counts instead of arrival order:

1. Tokens that contain a digit, an email address or a URL are masked.
2. The token count and the leading tokens determine the line's *leaf*.
3. Each remaining token is a *field*, regardless of line length.
4. The most frequent value of each field forms the leaf's main *template*, which is assigned to
   every line that matches it in at least half its fields.
5. In any other line, a field is constant if its value is about as frequent in the leaf as the
   line's most frequent half of fields, and variable otherwise. The leaf and those constants define
   its template.
6. Such a line is also compared with its *model*, a representative line that is the first to contain
   most of its frequent values. If at least half their fields match, its template is merged into the
   model's, so the variable tokens need not be in the same positions.

Only built-in functions are used, and all counts use map-side aggregation. Texts are shuffled by id
at most twice: to join with the line numbers to compare, and with the line numbers to remove.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    expr,
    get,
    inline,
    lit,
    min_by,
    mode,
    posexplode,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from boothlog.llm.tables import evaluate_once, split_words, materialize_to_storage
from boothlog.operators.joins import null_safe_join

WILDCARD = "<*>"

_VARIABLE_TOKEN = r"(?<!\S)(?=\S*?(?:[0-9@]|://))\S+"
# A cheap prefilter that lets most lines skip the much slower regex above.
_VARIABLE_HINT_PATTERN = "[0123456789@/]"


@dataclass(frozen=True)
class TemplateTreeConfig:
    """Parse tree settings and recurrence thresholds.

    ``similarity`` is the minimum fraction of a line's fields that must be constant for the rest to
    become wildcards. A template recurs if it appears in at least ``min_documents`` distinct texts.
    A line of more than ``short_line_words`` words is a *passage*, too long to repeat by chance, so
    it also recurs if it appears in ``min_passage_documents`` texts. Its masked tokens may differ,
    as long as the fraction of unmasked tokens is at least ``similarity``.
    """

    leading_tokens: int = 2
    similarity: float = 0.5
    min_documents: int = 3
    keep_first: bool = True
    short_line_words: int = 50
    min_passage_documents: int = 2


def remove_recurring_lines(
    docs: DataFrame,
    config: TemplateTreeConfig = TemplateTreeConfig(),
    count_as: str | None = "n_dropped",
) -> DataFrame:
    """Return all rows, with recurring lines removed from ``text`` and counted in ``count_as``.

    With ``keep_first``, the first line of each template by id and position is kept, so no passage
    is removed from the corpus entirely. Exact duplicate texts count once and get the same result;
    removing them is left to document deduplication. Lines are split on line feeds, and lines
    without words are kept. Null texts stay null, and a text with all its lines removed becomes
    empty. Null ids sort last, and duplicate rows are preserved. Other columns pass through, except
    that an existing ``count_as`` column is overwritten.
    """
    lines = materialize_to_storage(_parse_lines(docs, config), "lines")
    variants = materialize_to_storage(
        _distinct_line_variants(docs, lines, config), "variants"
    )
    templates = materialize_to_storage(_learn_templates(variants, config), "templates")
    lines = _explode_line_patterns(lines.join(templates, "line_id", "left"), config)
    removals = materialize_to_storage(_find_lines_to_remove(lines, config), "losses")

    to_remove = coalesce("lost", array())

    def rebuild_text(text_lines: Column) -> Column:
        line_numbers = array_except(sequence(lit(0), size(text_lines) - 1), to_remove)
        return array_join(
            transform(line_numbers, lambda line_no: text_lines[line_no]), "\n"
        )

    cleaned = transform(array(split("row.text", "\n")), rebuild_text)[0]
    row = col("row").withField(
        "text", when(size(to_remove) > 0, cleaned).otherwise(col("row.text"))
    )
    if count_as:
        row = row.withField(count_as, size(to_remove).cast("bigint"))
    keyed_docs = docs.select("doc_id", _text_id(), struct("*").alias("row"))
    joined = null_safe_join(keyed_docs, removals, ["doc_id", "text_id"], "left")
    return joined.select(inline(array(row)))


def _text_id() -> Column:
    return xxhash64("text").alias("text_id")


def _tokenize_line(line: Column) -> Column:
    masked = regexp_replace(line, _VARIABLE_TOKEN, WILDCARD)
    return split_words(when(line.rlike(_VARIABLE_HINT_PATTERN), masked).otherwise(line))


def _parse_lines(docs: DataFrame, config: TemplateTreeConfig) -> DataFrame:
    """Return the position, token hash, leaf and passage hash of each line that contains a word."""
    line, tokens = col("line"), col("tokens")
    # Masking would give all numeric lines with the same token count the same passage hash.
    enough_unmasked = size(array_remove(tokens, WILDCARD)) >= _min_constant_fields(
        "tokens", config
    )
    passage_hash = xxhash64(when(enough_unmasked, tokens).otherwise(split_words(line)))
    return (
        docs.select("doc_id", _text_id(), "text")
        .select(
            "doc_id",
            "text_id",
            posexplode(split("text", "\n")).alias("line_no", "line"),
        )
        .withColumn("tokens", evaluate_once(_tokenize_line(line)))
        .filter(size(tokens) > 0)
        .select(
            "doc_id",
            "text_id",
            "line_no",
            xxhash64(tokens).alias("line_id"),
            xxhash64(size(tokens), F.slice(tokens, 1, config.leading_tokens)).alias(
                "leaf"
            ),
            when(size(tokens) > config.short_line_words, passage_hash).alias("passage"),
        )
    )


def _distinct_line_variants(
    docs: DataFrame, lines: DataFrame, config: TemplateTreeConfig
) -> DataFrame:
    """Return ``leaf, line_id, fields`` for distinct lines in leaves large enough for a template.

    Lines are deduplicated, so a line repeated throughout the corpus does not become a hot key.
    """
    may_branch = (count("*") >= config.min_documents) & (
        F.min("line_id") < F.max("line_id")
    )
    branching_leaves = (
        lines.groupBy("leaf").agg(may_branch.alias("branches")).filter("branches")
    )
    line_refs = (
        null_safe_join(lines, branching_leaves, ["leaf"], "semi")
        .dropDuplicates(["line_id"])
        .groupBy("doc_id", "text_id")
        .agg(collect_list(struct("leaf", "line_id", "line_no")).alias("wanted"))
    )

    def extract_lines(text_lines: Column) -> Column:
        return transform(
            "wanted", lambda ref: ref.withField("line", text_lines[ref["line_no"]])
        )

    texts = docs.select("doc_id", _text_id(), "text")
    tokens = col("tokens")
    fields = F.slice(tokens, config.leading_tokens + 1, size(tokens))
    return (
        null_safe_join(
            texts, materialize_to_storage(line_refs, "wanted"), ["doc_id", "text_id"]
        )
        .select(inline(transform(array(split("text", "\n")), extract_lines)[0]))
        .withColumn("tokens", evaluate_once(_tokenize_line(col("line"))))
        .select("leaf", "line_id", fields.alias("fields"))
        .distinct()
    )


def _learn_templates(variants: DataFrame, config: TemplateTreeConfig) -> DataFrame:
    """Return ``line_id, template`` for lines similar to enough distinct lines in their leaf."""
    fields = variants.select(
        "leaf", "line_id", posexplode("fields").alias("field_no", "token")
    )
    fields = fields.withColumn("value", xxhash64("field_no", "token")).drop("token")
    field_keys = ["leaf", "field_no"]
    value = col("value")
    frequent = fields.groupBy(*field_keys, "value").agg(
        count("*").alias("support"), F.min("line_id").alias("holder")
    )
    frequent = materialize_to_storage(
        frequent.filter(col("support") >= config.min_documents), "common"
    )
    mode_value = F.max(struct("support", value))["value"]
    field_modes = frequent.groupBy(*field_keys).agg(mode_value.alias("usual"))

    min_matches = _min_constant_fields("ranked", config)
    constant_fields = F.filter(
        "ranked", lambda entry: 2 * entry["support"] > col("level")
    )
    line_template = xxhash64("leaf", sort_array(constant_fields["value"]))
    template = when(col("agreeing") >= min_matches, col("leaf")).otherwise(
        line_template
    )
    matched = (
        fields.join(
            null_safe_join(frequent, field_modes, field_keys),
            [*field_keys, "value"],
            "left",
        )
        .groupBy("line_id", "leaf")
        .agg(
            count_if(value == col("usual")).alias("agreeing"),
            sort_array(collect_list(struct("support", value)), asc=False).alias(
                "ranked"
            ),
            mode("holder", deterministic=True).alias("model"),
        )
        .withColumn("level", get("ranked", min_matches - 1)["support"])
        .filter(col("level").isNotNull())
        .select("line_id", "model", template.alias("template"))
    )
    return _merge_templates(
        materialize_to_storage(matched.join(variants, "line_id"), "matched"), config
    )


def _merge_templates(matched: DataFrame, config: TemplateTreeConfig) -> DataFrame:
    """Merge each template into that of its first matching model; return ``line_id, template``."""
    models = matched.select("line_id", "fields", "template").toDF(
        "model", "model_fields", "joined"
    )
    field_matches = zip_with(
        "fields", "model_fields", lambda left, right: left == right
    )
    candidates = matched.filter("template != leaf AND model != line_id")
    merge_targets = (
        null_safe_join(candidates, models, ["model"])
        .filter(
            size(array_remove(field_matches, False))
            >= _min_constant_fields("fields", config)
        )
        .groupBy("template")
        .agg(min_by("joined", "model").alias("joined"))
    )
    return null_safe_join(matched, merge_targets, ["template"], "left").select(
        "line_id", coalesce("joined", "template").alias("template")
    )


def _min_constant_fields(fields_col: str, config: TemplateTreeConfig) -> Column:
    return ceil(size(fields_col) * lit(config.similarity)).cast("int")


def _explode_line_patterns(lines: DataFrame, config: TemplateTreeConfig) -> DataFrame:
    """Return one row per line and candidate ``pattern``, with its ``min_texts`` threshold."""

    def build_pattern(key: Column, min_texts: int) -> Column:
        return struct(key.alias("pattern"), lit(min_texts).alias("min_texts"))

    patterns = array(
        build_pattern(coalesce("template", "line_id"), config.min_documents),
        build_pattern(col("passage"), config.min_passage_documents),
    )
    return lines.select("doc_id", "text_id", "line_no", inline(patterns)).filter(
        "pattern IS NOT NULL"
    )


def _find_lines_to_remove(lines: DataFrame, config: TemplateTreeConfig) -> DataFrame:
    """Return the line numbers to remove from each affected document, as ``lost``."""
    sort_key = struct(
        col("doc_id").isNull().alias("last"), "doc_id", "line_no", "text_id"
    )
    pattern_keys = ["pattern", "min_texts"]
    repeated = lines.groupBy(*pattern_keys).count().filter("count >= min_texts")
    lines = materialize_to_storage(
        null_safe_join(lines, repeated, pattern_keys, "semi"), "repeated"
    )
    recurring = (
        lines.groupBy(*pattern_keys, "text_id")
        .agg(F.min(sort_key).alias("first"))
        .groupBy(*pattern_keys)
        .agg(count("*").alias("texts"), F.min("first").alias("first"))
        .filter("texts >= min_texts")
    )
    is_first = expr("text_id = first.text_id AND line_no = first.line_no")
    return (
        null_safe_join(lines, recurring, pattern_keys)
        .filter(~(is_first & lit(config.keep_first)))
        .groupBy("doc_id", "text_id")
        .agg(collect_set("line_no").alias("lost"))
    )
