"""Container trips: unbroken runs of readings with the same cargo and route.

* :func:`label_trips` – each reading with the number of its trip.
* :func:`trip_history` – one row per trip.
* :func:`spoilage_loss` – value left after all hours of a trip, and when it fell below the secondary market's price.

Runs, running products and gaps depend on a container's readings in order. No
task sorts a whole container: readings are ordered within one day (losses: one
hour) of one container, and what it passes on to the next (its last cargo, its
trips, its loss) is carried through a table with one row per container and day or hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chillwatch.functions import rules
from chillwatch.functions.ordering import asc_nulls_last
from chillwatch.operators.joins import bounded_broadcast

TRIP_KEY = ["container_id", "trip_no"]
CARGO = ["commodity", "origin", "destination"]
TRIP_COLUMNS = [*TRIP_KEY, *CARGO, "first_reading_at", "last_reading_at", "readings"]
LOSS_COLUMNS = [*TRIP_KEY, *CARGO, "trip_hours", "high_risk_hours", "remaining_share", "payout_per_kg", "secondary_better_from"]


def _before(*keys: str, by: str) -> Window:
    return Window.partitionBy(*keys).orderBy(by).rowsBetween(Window.unboundedPreceding, -1)


def trip_readings(raw: DataFrame) -> DataFrame:
    """Readings that belong to a trip, with upper-case container ids: those with a container, a commodity and a time."""
    known = raw.where(F.col("container_id").isNotNull() & F.col("commodity").isNotNull() & F.col("event_timestamp").isNotNull())
    return known.withColumn("container_id", F.upper("container_id"))


def label_trips(readings: DataFrame) -> DataFrame:
    """``readings`` (see :func:`trip_readings`) with ``trip_no``: 1, 2, ... within each container.

    A container's readings are taken by time, then commodity, origin and
    destination (nulls last). A new trip starts wherever one of the last three changes.
    Rows are placed by container and day; a column ``_day`` that holds the date of the reading is kept, and the placement with it.
    """
    cargo = F.struct(*CARGO)
    daily = ["container_id", "_day"]
    in_order = Window.partitionBy(*daily).orderBy("event_timestamp", *[F.asc_nulls_last(c) for c in CARGO])
    rows = readings.withColumn("_day", F.to_date("event_timestamp")).withColumn("_previous", F.lag(cargo).over(in_order))
    changed = (F.col("_previous").isNotNull() & (F.col("_previous") != cargo)).cast("long")
    rows = rows.withColumn("_change", F.sum(changed).over(in_order.rowsBetween(Window.unboundedPreceding, 0))).drop("_previous")

    place = F.struct("event_timestamp", *[k.alias(f"_k{i}") for i, k in enumerate(k for c in CARGO for k in asc_nulls_last(c))], cargo.alias("cargo"))
    days = rows.groupBy(*daily).agg(F.min(place)["cargo"].alias("_first"), F.max(place)["cargo"].alias("_last"), F.max("_change").alias("_changes"))
    earlier = F.lag("_last").over(Window.partitionBy("container_id").orderBy("_day"))
    days = days.withColumn("_starts", (earlier.isNull() | (earlier != F.col("_first"))).cast("long"))
    so_far = F.coalesce(F.sum(F.col("_starts") + F.col("_changes")).over(_before("container_id", by="_day")), F.lit(0))
    days = days.select(*daily, (so_far + F.col("_starts")).alias("_number"))
    return rows.join(days, daily).select(*readings.columns, (F.col("_number") + F.col("_change")).alias("trip_no"))


def trip_history(labelled: DataFrame) -> DataFrame:
    """One row per trip: its cargo and route, first and last reading time, and readings (repeats included)."""
    trips = labelled.groupBy(*TRIP_KEY, *CARGO).agg(
        F.min("event_timestamp").alias("first_reading_at"), F.max("event_timestamp").alias("last_reading_at"),
        F.count("*").alias("readings"))
    return trips.select(*TRIP_COLUMNS)


def _hours_between(start: Column, end: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(3.6e9)


def spoilage_loss(labelled: DataFrame, prices: DataFrame, price_rows: int | None = None) -> DataFrame:
    """Per trip of a priced commodity, the share of its value that is left after all its hours.

    At each instant the highest hourly spoilage rate of its readings applies,
    until the trip's next instant. ``secondary_better_from`` is the first
    instant at which the primary price times the share left by then is below
    the secondary price.
    """
    rate = rules.spoilage_rate(F.round("temperature_c", 2), F.round("humidity_pct", 2))
    listed = bounded_broadcast(prices.select("commodity"), source=prices, known_rows=price_rows)
    hourly = [*TRIP_KEY, "_hour"]
    instants = (labelled.join(listed, "commodity", "left_semi")
                .groupBy(*hourly[:2], *CARGO, F.date_trunc("hour", "event_timestamp").alias("_hour"), "event_timestamp")
                .agg(F.max(rate).alias("_rate")))
    in_order = Window.partitionBy(*hourly).orderBy("event_timestamp")
    held = F.coalesce(_hours_between(F.col("event_timestamp"), F.lead("event_timestamp").over(in_order)), F.lit(0.0))
    instants = (instants.withColumn("_held", held)
                # Shares multiply, so their logarithms add up in any order.
                .withColumn("_log", F.col("_held") * F.log(1 - F.col("_rate").cast("double")))
                .withColumn("_log_before", F.coalesce(F.sum("_log").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))))

    high = F.col("_rate") == F.lit(rules.RATE_HIGH)
    hours = instants.groupBy(*hourly, *CARGO).agg(
        F.min("event_timestamp").alias("_from"), F.max(F.struct("event_timestamp", "_rate")).alias("_end"),
        F.sum("_log").alias("_log"), F.sum("_held").alias("_held"), F.sum(F.when(high, F.col("_held")).otherwise(0.0)).alias("_high"))
    # The last instant of an hour holds until the first one of the trip's next hour with readings.
    following = F.lead("_from").over(Window.partitionBy(*TRIP_KEY).orderBy("_hour"))
    rest = F.coalesce(_hours_between(F.col("_end.event_timestamp"), following), F.lit(0.0))
    hours = (hours.withColumn("_rest", rest)
             .withColumn("_total", F.col("_log") + F.col("_rest") * F.log(1 - F.col("_end._rate").cast("double")))
             .withColumn("_earlier", F.coalesce(F.sum("_total").over(_before(*TRIP_KEY, by="_hour")), F.lit(0.0))))

    priced = bounded_broadcast(prices.select("commodity", F.col("primary_price_usd").cast("double").alias("_primary"),
                                             F.col("secondary_price_usd").cast("double").alias("_secondary")),
                               source=prices, known_rows=price_rows)
    hours = hours.join(priced, "commodity")
    below = lambda log: F.col("_primary") * F.exp(log) < F.col("_secondary")
    # The share only falls. It passes the limit within an hour, or on the way to the next one's first instant.
    passed = hours.where(~below(F.col("_earlier")) & below(F.col("_earlier") + F.col("_log"))).select(*hourly, "_earlier", "_primary", "_secondary")
    within = (instants.join(passed, hourly).where(below(F.col("_earlier") + F.col("_log_before")))
              .groupBy(*TRIP_KEY).agg(F.min("event_timestamp").alias("_within")))
    high_rest = F.when(F.col("_end._rate") == F.lit(rules.RATE_HIGH), F.col("_rest")).otherwise(0.0)
    trips = hours.groupBy(*TRIP_KEY, *CARGO).agg(
        F.sum(F.col("_held") + F.col("_rest")).alias("trip_hours"), F.sum(F.col("_high") + high_rest).alias("high_risk_hours"),
        F.exp(F.sum("_total")).alias("remaining_share"), F.max("_primary").alias("_primary"),
        F.min(F.when(below(F.col("_earlier")), F.col("_from"))).alias("_at_start"))
    return (trips.join(within, TRIP_KEY, "left")
            .withColumn("payout_per_kg", F.col("_primary") * F.col("remaining_share"))
            .withColumn("secondary_better_from", F.least("_at_start", "_within")).select(*LOSS_COLUMNS))
