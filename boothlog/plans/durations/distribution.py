"""Duration distributions: percentiles, histogram, outliers and robust means."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    least,
    lit,
    map_from_entries,
    percentile_approx,
    sequence,
    struct,
    try_element_at,
    zeroifnull,
)

from boothlog.functions.clock import floor_to
from boothlog.operators.joins import null_safe_join
from boothlog.operators.quantiles import exact_quantiles, median_and_mad, sigma_clip
from boothlog.plans.votes.statistics import (
    STATE_KEY,
    VOTE_KEY,
    ZONE_KEY,
    filter_finished_votes,
)

DURATIONS = ("TEMPO_DIGITACAO", "TEMPO_BIOMETRIA", "TEMPO_VOTO", "TEMPO_TOTAL")
PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def duration_percentiles(statistics: DataFrame) -> DataFrame:
    """Compute the exact p50, p90 and p99 of each duration per round and state."""
    unpivoted = statistics.unpivot(
        list(STATE_KEY), list(DURATIONS), "metric", "seconds"
    )
    quantiles = exact_quantiles(
        unpivoted, [*STATE_KEY, "metric"], "seconds", PERCENTILES
    )
    return quantiles.withColumnRenamed("count", "votes")


def approx_booth_quantiles(
    statistics: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Approximate booth time percentiles per round and state, and per round (null state)."""
    percentiles = percentile_approx(
        "TEMPO_VOTO", list(PERCENTILES.values()), round(1 / rank_error)
    )
    return (
        filter_finished_votes(statistics)
        .groupingSets([list(STATE_KEY), ["NR_TURNO"]], *STATE_KEY)
        .agg(
            count("*").alias("votes"),
            *(
                percentiles[index].cast("double").alias(name)
                for index, name in enumerate(PERCENTILES)
            ),
        )
    )


def duration_histogram(
    statistics: DataFrame, width: int = 10, last_bin: int = 600
) -> DataFrame:
    """Count votes per round and booth time bin, including empty bins. The last bin is unbounded."""
    bin_start = least(floor_to(col("TEMPO_VOTO"), width), lit(last_bin))
    bin_counts = (
        filter_finished_votes(statistics)
        .groupBy("NR_TURNO", bin_start.alias("bin_start"))
        .count()
    )
    bins = (
        bin_counts.groupBy("NR_TURNO")
        .agg(
            map_from_entries(collect_list(struct("bin_start", "count"))).alias("counts")
        )
        .withColumn("bin_start", explode(sequence(lit(0), lit(last_bin), lit(width))))
        .withColumn("votes", zeroifnull(try_element_at("counts", "bin_start")))
    )
    round_window = Window.partitionBy("NR_TURNO")
    share = F.sum("votes").over(round_window.orderBy("bin_start")) / F.sum(
        "votes"
    ).over(round_window)
    return bins.select(
        "NR_TURNO", "bin_start", "votes", share.alias("cumulative_share")
    )


def duration_outliers(statistics: DataFrame, mads: float = 5) -> DataFrame:
    """Find votes with a booth time over ``mads`` median absolute deviations from the zone median.

    ``statistics`` is scanned twice, so it should be materialised first.
    """
    votes = filter_finished_votes(statistics).select(*VOTE_KEY, "TEMPO_VOTO")
    zone_stats = (
        median_and_mad(votes, ZONE_KEY, "TEMPO_VOTO")
        .withColumnsRenamed({"median": "zone_median", "mad": "zone_mad"})
        .filter(col("zone_mad") > 0)
    )
    abs_deviation = F.abs(col("TEMPO_VOTO") - col("zone_median"))
    return null_safe_join(votes, zone_stats, ZONE_KEY).filter(
        abs_deviation > mads * col("zone_mad")
    )


def clipped_booth_time(statistics: DataFrame) -> DataFrame:
    """Average booth time per round and state, sigma-clipping outliers from segmentation errors."""
    return sigma_clip(statistics, STATE_KEY, "TEMPO_VOTO").withColumnsRenamed(
        {
            "count": "votes",
            "kept": "kept_votes",
            "mean": "clipped_mean",
            "stddev": "clipped_stddev",
        }
    )
