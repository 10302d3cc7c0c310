"""Log anomaly scoring, used to select terminals for an audit.

A line's surprisal is based on how few logs contain its message kind (mix), that kind directly
after the previous kind (order), or that pair with a similar pause in between (timing). Counting
logs rather than lines stops a single oversized log from skewing the baseline. Case, whitespace
and mojibake carry no information about a terminal, so they are normalized first.

A log's surprisals are summed as odds rather than averaged. Its rarest line therefore dominates
regardless of how many normal lines surround it, and a short log of normal lines scores low.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    broadcast,
    ceil,
    col,
    count,
    countDistinct,
    desc,
    floor,
    greatest,
    inline,
    least,
    lit,
    log2,
    lower,
    percentile_approx,
    regexp_replace,
    row_number,
    shiftright,
    signum,
    struct,
    when,
    xxhash64,
)

from boothlog.functions.text import mask_numbers, normalize_message
from boothlog.operators.folds import previous_value, running_count
from boothlog.operators.joins import null_safe_join
from boothlog.operators.segments import seconds_since_previous
from boothlog.operators.units import Ordering, GroupSpec
from boothlog.plans.logs import is_error, per_log
from boothlog.sources.scratch import stage

ANOMALY_COMPONENTS = ("mix", "order", "timing")

_TRANSITION_KEYS = ["previous_kind", "kind", "pause"]
_TIE_BUCKET_BITS = 10

# Weight of an error relative to an equally rare non-error message.
_ERROR_WEIGHT = 8
# A surprisal below one bit means that most logs contain a similar line.
_MIN_EXPLANATION_BITS = 1


def score_log_anomalies(log: DataFrame) -> DataFrame:
    """Return one row per log, ranked by descending anomaly score.

    ``mix_bits``, ``order_bits`` and ``timing_bits`` are the summed odds on a log scale.
    ``anomaly_score`` is the largest excess of a component over its median across all logs.
    ``main_reason`` names that component, and ``oddest_line_no`` is the line to inspect first.
    """
    return _rank_logs(_score_transitions(log))


def explain_log_anomalies(
    log: DataFrame, top_logs: int = 100, top_lines: int = 3
) -> DataFrame:
    """Return the rarest lines of the most anomalous logs for an auditor to review.

    ``rank_no`` is the log's overall rank, and ``clue_no`` the line's rank within its log, with
    ties going to the earlier line. ``bits`` is the sum of the line's three surprisals, and
    ``aspect`` names the largest. ``like_lines`` counts the lines with the same kind, predecessor
    and pause; only the first is returned. Lines with an equivalent in most logs are excluded.
    """
    transitions = _score_transitions(log)
    anomalous_logs = _rank_logs(transitions).filter(col("rank_no") <= top_logs)
    anomalous_logs = broadcast(anomalous_logs.select("log_file_name", "rank_no"))
    bits = {name: col(f"{name}_bits") for name in ANOMALY_COMPONENTS}
    components = (
        struct(bits[name].alias("bits"), lit(name).alias("aspect"))
        for name in ANOMALY_COMPONENTS
    )
    rarity_window = Window.partitionBy("log_file_name").orderBy(desc("bits"), "line_no")
    rarest_lines = (
        null_safe_join(transitions, anomalous_logs, ["log_file_name"])
        .withColumnsRenamed({"first_line": "line_no", "lines": "like_lines"})
        .withColumns(
            {"bits": sum(bits.values()), "aspect": greatest(*components)["aspect"]}
        )
        .filter(col("bits") >= _MIN_EXPLANATION_BITS)
        .withColumn("clue_no", row_number().over(rarity_window))
        .filter(col("clue_no") <= top_lines)
    )
    join_keys = ["log_file_name", "line_no"]
    output_cols = (
        "rank_no",
        "clue_no",
        "aspect",
        "bits",
        "like_lines",
        "datetime",
        "operation",
    )
    return (
        null_safe_join(log, broadcast(rarest_lines), join_keys)
        .select(*join_keys, *output_cols)
        .distinct()
    )


def _score_transitions(log: DataFrame) -> DataFrame:
    transitions = stage(_count_transitions(log), "moves")
    return null_safe_join(
        transitions, _compute_surprisals(transitions), _TRANSITION_KEYS
    )


def _rank_logs(transitions: DataFrame) -> DataFrame:
    bits = [col(f"{name}_bits") for name in ANOMALY_COMPONENTS]
    logs = stage(_aggregate_surprisals(transitions), "log-odds")
    # Longer logs are more likely to contain a rare order or pause, so normalize those by length.
    # A rare message is equally anomalous in a log of any length.
    median_length = logs.agg(percentile_approx("line_count", 0.5)).first()[0] or 1
    length_factor = greatest(col("line_count") / median_length, lit(1.0))
    odds = (col("mix"), col("order") / length_factor, col("timing") / length_factor)
    logs = logs.select(
        "log_file_name",
        "line_count",
        *(
            log2(1 + value).alias(f"{name}_bits")
            for name, value in zip(ANOMALY_COMPONENTS, odds)
        ),
        "oddest_line_no",
    )

    medians = logs.agg(*(percentile_approx(value, 0.5) for value in bits)).first()
    scores = [
        struct(
            (value - (median or 0)).alias("anomaly_score"),
            lit(name).alias("main_reason"),
        )
        for name, value, median in zip(ANOMALY_COMPONENTS, bits, medians)
    ]
    return rank_by_score(logs.select("*", inline(array(greatest(*scores)))))


def rank_by_score(scored: DataFrame) -> DataFrame:
    """Add ``rank_no``. A file name hash breaks ties and splits large tie groups into blocks."""
    neg_score = -col("anomaly_score")
    name_hash = xxhash64("log_file_name")
    ranking = Ordering(
        GroupSpec((), split=True),
        by=(neg_score, name_hash, col("log_file_name")),
        blocks=(
            floor(1000 * asinh(neg_score)),
            neg_score,
            shiftright(name_hash, 64 - _TIE_BUCKET_BITS),
        ),
    )
    return ranking.scan(scored, rank_no=running_count(lit(True)))


def _aggregate_surprisals(transitions: DataFrame) -> DataFrame:
    """Sum the odds against each distinct kind, pair or transition, per log and component.

    A repeated pair or pause gets more weight, but only logarithmically in its line count.
    """
    bits = {name: col(f"{name}_bits") for name in ANOMALY_COMPONENTS}
    repeat_weight = 1 + log2("lines")
    scored = transitions.withColumns(
        {
            "timing": (2 ** bits["timing"] - 1) * repeat_weight,
            "oddest": struct((-sum(bits.values())).alias("plainness"), "first_line"),
        }
    )

    def aggregate_by(df: DataFrame, keys: list[str], *components: str) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in ("lines", *components))
        return df.groupBy("log_file_name", *keys).agg(
            *sums, F.min("oddest").alias("oddest")
        )

    kind_keys = ["kind", "weight", "mix_bits"]
    pairs = aggregate_by(scored, [*kind_keys, "previous_kind", "order_bits"], "timing")
    pairs = pairs.withColumn("order", (2 ** bits["order"] - 1) * repeat_weight)
    kinds = aggregate_by(pairs, kind_keys, "timing", "order")
    kinds = kinds.withColumn("mix", (2 ** bits["mix"] - 1) * col("weight"))
    return aggregate_by(kinds, [], *ANOMALY_COMPONENTS).select(
        "log_file_name",
        col("lines").alias("line_count"),
        *ANOMALY_COMPONENTS,
        col("oddest.first_line").alias("oddest_line_no"),
    )


@per_log
def _count_transitions(log: DataFrame, logs: GroupSpec) -> DataFrame:
    """Count transitions between message kinds in each log, bucketed by pause length."""
    ordering = logs.by_position("line_no")
    masked = mask_numbers(lower(normalize_message(col("operation"))))
    # Collapse repeated tokens so a list, such as a register dump, has the same kind at any length.
    message = regexp_replace(masked, r"( [^ ]*+)\1++", "$1")
    kind = xxhash64("operation_label_2", "operation_label", message).alias("kind")
    weight = when(is_error(), _ERROR_WEIGHT).otherwise(1).alias("weight")
    lines = ordering.scan(
        ordering.distinct(
            log.select("log_file_name", "line_no", "datetime", kind, weight)
        ),
        previous_kind=previous_value(col("kind")),
        seconds=seconds_since_previous("datetime"),
    )
    seconds = col("seconds")
    pause_bucket = signum(seconds) * ceil(F.log(4.0, F.abs(seconds) + 1))
    return (
        lines.withColumn("pause", pause_bucket.cast("int"))
        .groupBy("log_file_name", *_TRANSITION_KEYS, "weight")
        .agg(count("*").alias("lines"), F.min("line_no").alias("first_line"))
    )


def _compute_surprisals(transitions: DataFrame) -> DataFrame:
    """Compute each transition's three surprisals in bits, each conditional on the previous one."""

    def count_logs_by(name: str, *columns: str) -> DataFrame:
        return transitions.groupBy(*columns).agg(
            countDistinct("log_file_name").alias(name)
        )

    total_logs = lit(transitions.select("log_file_name").distinct().count())
    kind_counts = count_logs_by("with_kind", "kind")
    counts = transitions.groupBy(*_TRANSITION_KEYS).agg(count("*").alias("with_pause"))
    for other_counts, join_keys in (
        (
            count_logs_by("with_pair", "previous_kind", "kind"),
            ["previous_kind", "kind"],
        ),
        (kind_counts, ["kind"]),
        (kind_counts.toDF("previous_kind", "with_previous"), ["previous_kind"]),
    ):
        counts = null_safe_join(counts, other_counts, join_keys, "left")
    return counts.select(
        *_TRANSITION_KEYS,
        log2(total_logs / col("with_kind")).alias("mix_bits"),
        log2(least("with_kind", "with_previous") / col("with_pair")).alias(
            "order_bits"
        ),
        log2(col("with_pair") / col("with_pause")).alias("timing_bits"),
    )
