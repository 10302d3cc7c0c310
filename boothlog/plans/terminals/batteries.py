"""Battery life estimates per terminal, based on the charge levels logged by its power unit."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, struct, when

from boothlog.functions.clock import (
    SECONDS_PER_HOUR,
    SECONDS_PER_MINUTE,
    seconds_between,
)
from boothlog.operators.folds import previous_value
from boothlog.operators.segments import seconds_since_previous, segment_opened_by
from boothlog.operators.units import GroupSpec, apply_per_group

MAX_GAP_SECONDS = 30 * SECONDS_PER_MINUTE
POLLING_DAY_HOURS = 9


def battery_endurance(readings: DataFrame, terminals: DataFrame) -> DataFrame:
    """Summarise each terminal's measured discharges and estimate its hours on a full charge.

    A discharge is a run of on-battery readings with no gap over 30 minutes, measured from its first
    to its last valid charge level. A battery needs replacement if it would not last a polling day.
    If no charge was used, ``endurance_hours`` and ``needs_replacement`` are null.
    """
    serials = terminals.select("serial_no")
    valid_readings = readings.filter(isnotnull("read_at")).join(
        serials, "serial_no", "semi"
    )
    totals = (
        apply_per_group(valid_readings, ["serial_no"], _summarise_discharges)
        .groupBy("serial_no")
        .agg(
            count("*").alias("discharges"),
            F.sum("seconds").alias("battery_seconds"),
            F.sum("used").alias("reserve_used"),
        )
    )
    used_pct = col("reserve_used")
    hours = when(
        used_pct > 0, 100 * col("battery_seconds") / (SECONDS_PER_HOUR * used_pct)
    )
    endurance_columns = {
        "endurance_hours": hours,
        "needs_replacement": hours < POLLING_DAY_HOURS,
    }
    return (
        serials.join(totals, "serial_no", "left")
        .fillna(0)
        .withColumns(endurance_columns)
    )


def _summarise_discharges(readings: DataFrame, serials: GroupSpec) -> DataFrame:
    order = serials.by_time("read_at", "reading_id")
    on_battery = col("on_battery")
    lagged = order.scan(
        order.distinct(readings),
        was_on_battery=previous_value(on_battery),
        gap=seconds_since_previous("read_at"),
    )
    is_continuation = (
        col("was_on_battery") & (col("gap") <= MAX_GAP_SECONDS)
    ).eqNullSafe(True)
    segmented = order.scan(lagged, discharge_no=segment_opened_by(~is_continuation))

    reading = struct("read_at", "reading_id", "reserve_pct")
    first, last = F.min(reading), F.max(reading)
    return (
        segmented.filter(on_battery & col("reserve_pct").between(0, 100))
        .groupBy("serial_no", "discharge_no")
        .agg(
            seconds_between(first["read_at"], last["read_at"]).alias("seconds"),
            (first["reserve_pct"] - last["reserve_pct"]).alias("used"),
        )
        .filter("seconds > 0")
    )
