"""Duration aggregates by section and higher geographic levels."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    col,
    count,
    count_if,
    desc,
    get,
    grouping_id,
    lit,
    row_number,
    try_divide,
    when,
)

from boothlog.operators.quantiles import exact_quantiles
from boothlog.plans.votes.statistics import (
    SECTION_KEY,
    STATE_KEY,
    filter_finished_votes,
    filter_known_sections,
)

# A section's median is unreliable with fewer votes than this.
MIN_VOTES_FOR_MEDIAN = 10

_AREA_LEVELS = {
    "round": "NR_TURNO",
    "state": "SG_UF",
    "municipality": "NR_MUNICIPIO",
    "zone": "NR_ZONA",
}


def section_summary(statistics: DataFrame) -> DataFrame:
    """Summarise finished votes, biometric outcomes and mean phase seconds per section and round."""
    return (
        filter_finished_votes(statistics)
        .groupBy(*SECTION_KEY)
        .agg(
            count("*").alias("votes"),
            count("IND_SUCESSO_BIOMETRIA").alias("biometric_votes"),
            count_if(~col("IND_SUCESSO_BIOMETRIA")).alias("manual_votes"),
            avg("TEMPO_DIGITACAO").alias("mean_digitacao"),
            avg("TEMPO_BIOMETRIA").alias("mean_biometria"),
            avg("TEMPO_VOTO").alias("mean_voto"),
            avg("TEMPO_TOTAL").alias("mean_total"),
            F.min("DT_FIM_VOTO").alias("first_vote_at"),
            F.max("DT_FIM_VOTO").alias("last_vote_at"),
        )
    )


def section_medians(statistics: DataFrame) -> DataFrame:
    """Compute ``votes`` and the exact ``median_voto`` per section and round.

    Groups with fewer than ``MIN_VOTES_FOR_MEDIAN`` finished votes are excluded.
    """
    medians = exact_quantiles(
        statistics, SECTION_KEY, "TEMPO_VOTO", {"median_voto": 0.5}
    )
    return medians.withColumnRenamed("count", "votes").filter(
        col("votes") >= MIN_VOTES_FOR_MEDIAN
    )


def slowest_sections(statistics: DataFrame, top: int = 10) -> DataFrame:
    """Return the ``top`` sections with the longest median booth time per state and round."""
    sections = filter_known_sections(section_medians(statistics)).filter(
        col("NR_TURNO").isNotNull()
    )
    rank_window = Window.partitionBy(*STATE_KEY).orderBy(
        desc("median_voto"), "NR_ZONA", "NR_SECAO"
    )
    return sections.select(
        *SECTION_KEY,
        row_number().over(rank_window).alias("rank_no"),
        "votes",
        "median_voto"
    ).filter(col("rank_no") <= top)


def round_comparison(statistics: DataFrame) -> DataFrame:
    """Compare each section's finished vote count and mean booth time between rounds 1 and 2."""

    def booth_time_for_round(round_no: int) -> Column:
        return when(col("NR_TURNO") == round_no, col("TEMPO_VOTO"))

    round1_time = booth_time_for_round(1)
    round2_time = booth_time_for_round(2)
    return (
        filter_known_sections(filter_finished_votes(statistics))
        .filter(col("NR_TURNO").isin(1, 2))
        .groupBy("SG_UF", "NR_ZONA", "NR_SECAO")
        .agg(
            count(round1_time).alias("votes_1"),
            count(round2_time).alias("votes_2"),
            (count(round2_time) - count(round1_time)).alias("votes_change"),
            avg(round1_time).alias("mean_voto_1"),
            avg(round2_time).alias("mean_voto_2"),
            try_divide(avg(round2_time), avg(round1_time)).alias("time_ratio"),
        )
    )


def duration_rollup(statistics: DataFrame) -> DataFrame:
    """Roll up booth and identification times by zone, municipality, state and round.

    Only finished votes are included.
    """
    area_cols = list(_AREA_LEVELS.values())
    zone_totals = (
        filter_finished_votes(statistics)
        .groupBy(*area_cols)
        .agg(
            count("*").alias("votes"),
            F.sum("TEMPO_VOTO").alias("booth_seconds"),
            F.max("TEMPO_VOTO").alias("max_voto"),
            count("TEMPO_BIOMETRIA").alias("identified"),
            F.sum("TEMPO_BIOMETRIA").alias("identifying_seconds"),
        )
    )
    rollup = zone_totals.groupingSets(
        [area_cols[: depth + 1] for depth in range(len(area_cols))], *area_cols
    ).agg(
        get(lit(list(_AREA_LEVELS)[::-1]), bit_count(grouping_id())).alias(
            "area_level"
        ),
        F.sum("votes").alias("votes"),
        (F.sum("booth_seconds") / F.sum("votes")).alias("mean_voto"),
        F.max("max_voto").alias("max_voto"),
        try_divide(F.sum("identifying_seconds"), F.sum("identified")).alias(
            "mean_biometria"
        ),
    )
    return rollup.select(
        "area_level", *area_cols, "votes", "mean_voto", "max_voto", "mean_biometria"
    )


def biometric_success_by_model(statistics: DataFrame) -> DataFrame:
    """Compute fingerprint identification success rates and timing per round and terminal model."""
    attempts = col("NR_TENTATIVAS_BIOMETRIA")
    success = col("IND_SUCESSO_BIOMETRIA")
    return (
        statistics.filter(attempts > 0)
        .groupBy("NR_TURNO", "DS_MODELO_URNA")
        .agg(
            count("*").alias("votes"),
            avg(success.cast("int")).alias("success_rate"),
            avg((success & (attempts == 1)).cast("int")).alias("first_try_rate"),
            avg(attempts).alias("mean_attempts"),
            avg("TEMPO_BIOMETRIA").alias("mean_biometria"),
        )
    )
