"""Repair of readings after a sensor outage, so that the data checks pass again.

A missing temperature or humidity is taken from the same trip: the latest
measured value up to the reading's time, else the earliest one after it. As in
:mod:`chillwatch.operators.trips`, a trip is worked day by day. One row per day
carries the nearest measured values across.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chillwatch.operators.trips import TRIP_KEY, label_trips, trip_readings
from chillwatch.schemas import RAW_COLUMNS

FILLED = {"temperature_c": "temperature_filled", "humidity_pct": "humidity_filled"}
DAILY = [*TRIP_KEY, "_day"]


def _measured(c: str, sign: int = 1) -> Column:
    """(time, value) of a measured value, else null; with ``sign`` -1 the least one of a time is the highest value."""
    return F.when(F.col(c).isNotNull() & ~F.isnan(c), F.struct(F.col("event_timestamp").alias("at"), (F.col(c) * sign).alias("value")))


def repair_readings(raw: DataFrame) -> DataFrame:
    """Every raw reading with missing temperatures and humidities filled, and ``reason`` if it can't be used.

    ``reason`` is null for usable rows. Ids keep their case, values out of
    range count as measured, and repeats stay.
    """
    lost = F.col("container_id").isNull() | F.col("commodity").isNull() | F.col("event_timestamp").isNull()
    rows = label_trips(trip_readings(raw.withColumn("_loaded_id", F.col("container_id"))).withColumn("_day", F.to_date("event_timestamp")))
    upto = Window.partitionBy(*DAILY).orderBy("event_timestamp").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    # Backwards in time, as a running minimum: a frame up to the end would be read anew for each row.
    after = Window.partitionBy(*DAILY).orderBy(F.desc("event_timestamp")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    by_day = Window.partitionBy(*TRIP_KEY).orderBy("_day")
    days = rows.groupBy(*DAILY).agg(*[F.max(_measured(c)).alias(f"_last_{c}") for c in FILLED],
                                    *[F.min(_measured(c, -1)).alias(f"_first_{c}") for c in FILLED])
    days = days.select(*DAILY,
                       *[F.last(f"_last_{c}", True).over(by_day.rowsBetween(Window.unboundedPreceding, -1))["value"].alias(f"_before_{c}")
                         for c in FILLED],
                       *[(-F.first(f"_first_{c}", True).over(by_day.rowsBetween(1, Window.unboundedFollowing))["value"]).alias(f"_after_{c}")
                         for c in FILLED])
    near = rows.withColumns({f"_upto_{c}": F.max(_measured(c)).over(upto)["value"] for c in FILLED}
                            | {f"_next_{c}": -F.min(_measured(c, -1)).over(after)["value"] for c in FILLED}).join(days, DAILY)
    nearest = lambda c: F.coalesce(*[f"_{where}_{c}" for where in ("upto", "before", "next", "after")])
    value = {c: F.when(_measured(c).isNotNull(), F.col(c)).otherwise(nearest(c)) for c in FILLED}
    filled = near.select(*[F.col("_loaded_id").alias(c) if c == "container_id" else value.get(c, F.col(c)).alias(c) for c in RAW_COLUMNS],
                         *[_measured(c).isNull().alias(name) for c, name in FILLED.items()])
    unmeasured = F.when(F.col("temperature_c").isNull(), F.lit("no temperature in the trip")).when(
        F.col("humidity_pct").isNull(), F.lit("no humidity in the trip"))
    no = F.lit(False)
    return filled.withColumn("reason", unmeasured).unionByName(raw.where(lost).select(
        *RAW_COLUMNS, *[no.alias(name) for name in FILLED.values()], F.lit("no container, commodity or time").alias("reason")))
