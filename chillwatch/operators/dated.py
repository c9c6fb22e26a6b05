"""Past readings judged by the price and route in force when they were taken.

Prices and routes come as logs of changes. A log is small, so each key's
changes travel as one array to the readings, which pick theirs without being
multiplied or sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chillwatch.functions import rules
from chillwatch.operators.joins import bounded_broadcast
from chillwatch.schemas import READING_COLUMNS

DATED_COLUMNS = [*READING_COLUMNS, "environmental_risk", "price_change_id", "price_per_kg", "quality_premium", "route_change_id",
                 "distance_km", "travel_time_hours", "time_to_spoilage_hours", "container_status", "spoilage_arbitrage_value"]
IMPACT_COLUMNS = ["day", "commodity", "origin", "destination", "readings", "missed_risk", "false_risk", "value_known", "value_final"]


def _with_log(readings: DataFrame, log: DataFrame, key: str, name: str) -> DataFrame:
    """``readings`` with all changes of their ``key`` and destination as array ``name``; null keys have none."""
    values = [c for c in log.columns if c not in ("change_id", key, "market", "effective_from")]
    changes = (log.where(F.col("effective_from").isNotNull()).groupBy(F.col(key).alias("_key"), F.col("market").alias("_market"))
               .agg(F.collect_set(F.struct("effective_from", "change_id", *values)).alias(name)))
    matches = (F.col(key) == F.col("_key")) & (F.col("destination") == F.col("_market"))
    return readings.join(bounded_broadcast(changes, source=log), matches, "left").drop("_key", "_market")


def _in_force(name: str, known: bool) -> Column:
    """The latest change at the reading's time (ties: the highest number); ``known``: of those recorded when it was loaded."""
    applies = lambda c: c["effective_from"] <= F.col("event_timestamp")
    recorded = lambda c: applies(c) & (c["recorded_at"] <= F.col("ingested_at"))
    return F.array_max(F.filter(name, recorded if known else applies))


def _judged(prices: str, routes: str) -> tuple[Column, Column]:
    """Status and premium at stake under the figures of two changes."""
    hours, travel = F.col("time_to_spoilage_hours"), F.col(routes)["travel_time_hours"]
    return (rules.container_status(hours, travel),
            rules.arbitrage_value(hours, travel, F.col(prices)["price_per_kg"], F.col(prices)["quality_premium"]))


def _with_logs(raw: DataFrame, price_changes: DataFrame, route_changes: DataFrame) -> DataFrame:
    readings = raw.withColumns({"environmental_risk": rules.environmental_risk(), "time_to_spoilage_hours": rules.time_to_spoilage()})
    return _with_log(_with_log(readings, price_changes, "commodity", "_prices"), route_changes, "origin", "_routes")


def dated_transit_arbitrage(raw: DataFrame, price_changes: DataFrame, route_changes: DataFrame) -> DataFrame:
    """Every reading with the price and route in force at its time, and its risk and premium at stake by them.

    A change in force counts with its nulls; older figures don't stand in for
    them. When a change was recorded plays no part.
    """
    rows = _with_logs(raw, price_changes, route_changes).withColumns(
        {"_price": _in_force("_prices", False), "_route": _in_force("_routes", False)}).drop("_prices", "_routes")
    status, value = _judged("_price", "_route")
    return rows.select("*", F.col("_price.change_id").alias("price_change_id"), "_price.price_per_kg", "_price.quality_premium",
                       F.col("_route.change_id").alias("route_change_id"), "_route.distance_km", "_route.travel_time_hours",
                       status.alias("container_status"), value.alias("spoilage_arbitrage_value")).select(*DATED_COLUMNS)


def late_change_impact(raw: DataFrame, price_changes: DataFrame, route_changes: DataFrame) -> DataFrame:
    """Days and lanes that were reported wrongly because a change was recorded late.

    Each reading is judged as it was when loaded, with the changes recorded by
    then, and finally, with all. A group is returned if any of its readings differs.
    """
    rows = _with_logs(raw, price_changes, route_changes).withColumns(
        {f"_{kind}_{when}": _in_force(f"_{kind}s", when == "known") for kind in ("price", "route") for when in ("known", "final")})
    columns = {}
    for when in ("known", "final"):
        columns[f"status_{when}"], columns[f"value_{when}"] = _judged(f"_price_{when}", f"_route_{when}")
    judged = rows.select(F.to_date("event_timestamp").alias("day"), "commodity", "origin", "destination", *[c.alias(n) for n, c in columns.items()])
    at_risk = lambda when: F.col(f"status_{when}") == rules.STATUS_AT_RISK
    differs = ~F.col("status_known").eqNullSafe(F.col("status_final")) | ~F.col("value_known").eqNullSafe(F.col("value_final"))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("decimal(22,2)").alias(c)
    return (judged.groupBy("day", "commodity", "origin", "destination")
            .agg(F.count("*").alias("readings"), F.count_if(at_risk("final") & ~at_risk("known")).alias("missed_risk"),
                 F.count_if(at_risk("known") & ~at_risk("final")).alias("false_risk"), total("value_known"), total("value_final"),
                 F.max(differs).alias("_differs"))
            .where("_differs").select(*IMPACT_COLUMNS))
