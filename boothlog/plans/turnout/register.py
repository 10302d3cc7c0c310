"""Queries that join logged votes with the section register and electorate profiles."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    floor,
    inline,
    lead,
    least,
    lit,
    max_by,
    struct,
    try_divide,
    when,
)

from boothlog.functions.clock import epoch_seconds, from_epoch_seconds
from boothlog.plans.logs import is_step_message

ROUNDS = (1, 2)
SECTION_COLUMN_MAPPING = {"uf": "SG_UF", "zona": "NR_ZONA", "secao": "NR_SECAO"}

# Demographic traits used to compare sections, each mapped to (column, matching values).
TRAITS = {
    "elderly": ("age_band", ("60-74", "75+")),
    "low_schooling": ("schooling", ("none", "basic")),
}


def join_register(df: DataFrame, sections: DataFrame, how: str = "inner") -> DataFrame:
    """Join the section register to a DataFrame that uses the vote statistics key columns."""
    register = sections.withColumnsRenamed(SECTION_COLUMN_MAPPING)
    return df.join(register, list(SECTION_COLUMN_MAPPING.values()), how)


def sections_without_logs(votes: DataFrame, sections: DataFrame) -> DataFrame:
    """Return registered sections and rounds with no completed vote in the extracted rows."""
    join_keys = ["turno", *SECTION_COLUMN_MAPPING]
    logged_sections = (
        votes.filter(is_step_message("DONE")).select(*join_keys).distinct()
    )
    expected = sections.withColumn(
        "turno", explode(lit([str(turno) for turno in ROUNDS]))
    )
    return expected.join(logged_sections, join_keys, "left_anti").select(
        "section_id",
        col("turno").cast("int"),
        *("uf", "municipio", "zona", "secao", "registered_voters"),
    )


def turnout_by_municipality(
    summary: DataFrame, sections: DataFrame, municipalities: DataFrame
) -> DataFrame:
    """Compute logged votes per registered voter, using only sections that have both."""
    joined = join_register(
        summary.filter(col("NR_TURNO").isNotNull()),
        sections.filter(col("registered_voters") > 0),
    )
    totals = joined.groupBy("NR_TURNO", "municipio").agg(
        count("*").alias("sections"),
        F.sum("votes").alias("votes"),
        F.sum("registered_voters").alias("registered_voters"),
    )
    return totals.join(municipalities, "municipio", "left").select(
        *("NR_TURNO", "municipio", "municipio_name", "region_name"),
        *("sections", "votes", "registered_voters"),
        (col("votes") / col("registered_voters")).alias("turnout"),
    )


def duration_by_electorate(
    summary: DataFrame, sections: DataFrame, electorate: DataFrame
) -> DataFrame:
    """Aggregate booth time and manual identification rate by demographic trait.

    Sections are binned in 10% bands by the share of their voters with each trait.
    """
    voter_counts = electorate.groupBy("section_id").agg(
        F.sum("voters").alias("total"),
        *(
            F.sum(when(col(column).isin(*values), col("voters")).otherwise(0)).alias(
                trait
            )
            for trait, (column, values) in TRAITS.items()
        ),
    )
    joined = join_register(summary.filter(col("NR_TURNO").isNotNull()), sections).join(
        voter_counts.filter(col("total") > 0), "section_id"
    )
    id_columns = [
        "NR_TURNO",
        "total",
        "votes",
        "mean_voto",
        "manual_votes",
        "biometric_votes",
    ]
    band = least(floor(10 * col("with_trait") / col("total")), lit(9)).try_cast("int")
    return (
        joined.unpivot(id_columns, list(TRAITS), "trait", "with_trait")
        .groupBy("NR_TURNO", "trait", band.alias("share_band"))
        .agg(
            count("*").alias("sections"),
            F.sum("votes").alias("votes"),
            (F.sum(col("mean_voto") * col("votes")) / F.sum("votes")).alias(
                "mean_voto"
            ),
            try_divide(F.sum("manual_votes"), F.sum("biometric_votes")).alias(
                "manual_rate"
            ),
        )
    )


def polling_place_concurrency(statistics: DataFrame, sections: DataFrame) -> DataFrame:
    """Compute peak booth concurrency and time with any booth in use, per polling place and round.

    A sweep line over entry and exit events avoids a self-join on votes. Events are pre-aggregated
    by second, so a polling place has at most one row per second regardless of its vote count.
    """
    votes = join_register(
        statistics.filter(col("NR_TURNO").isNotNull() & (col("TEMPO_VOTO") > 0)),
        sections.filter(col("place_id").isNotNull()),
    )
    end = epoch_seconds("DT_FIM_VOTO")
    entry_event = struct(
        (end - col("TEMPO_VOTO")).alias("second"), lit(1).alias("change")
    )
    exit_event = struct(end.alias("second"), lit(-1).alias("change"))
    net_changes = (
        votes.select("place_id", "NR_TURNO", inline(array(entry_event, exit_event)))
        .groupBy("place_id", "NR_TURNO", "second")
        .agg(
            F.sum("change").alias("change"),
            count_if(col("change") > 0).alias("entries"),
        )
    )
    place_window = Window.partitionBy("place_id", "NR_TURNO").orderBy("second")
    occupancy = net_changes.withColumns(
        {
            "booths": F.sum("change").over(place_window),
            "lasts": lead("second").over(place_window) - col("second"),
        }
    )
    first_peak = max_by("second", struct("booths", -col("second")))
    return occupancy.groupBy("place_id", "NR_TURNO").agg(
        F.sum("entries").alias("votes"),
        F.max("booths").alias("peak_booths"),
        from_epoch_seconds(first_peak).alias("peak_at"),
        F.sum(when(col("booths") > 0, col("lasts"))).alias("busy_seconds"),
    )
