"""Forecast from a trip's first instant whether its cargo will later reach high environmental risk.

The model is a table of frequencies: of earlier trips that began at about the
same temperature and humidity, the share that turned high. A cell with few
trips leans on all trips of its temperature, and those on all trips. Counts
are exact, so the same readings always give the same scores.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chillwatch.functions import rules
from chillwatch.operators.trips import TRIP_KEY

DEFAULT_CUTOFF = dt.datetime(2026, 5, 1)
# Cells of 1 degree and 5 percent; the first of each holds missing values, values beyond the range fall in the nearest.
TEMPERATURES, HUMIDITIES = (-20, 50, 1), (0, 100, 5)
# So many trips of a coarser group count as much as a cell's own.
WEIGHT = 10

FORECAST_COLUMNS = [*TRIP_KEY, "started_at", "risk_score", "turned_high"]


def _cells(scale: tuple[int, int, int]) -> int:
    low, high, step = scale
    return (high - low) // step + 2


def _cell(c: Column, scale: tuple[int, int, int]) -> Column:
    low, high, step = scale
    within = F.greatest(F.lit(float(low)), F.least(F.lit(float(high)), c))
    return F.coalesce(F.floor((within - low) / step) + 1, F.lit(0))


def trip_outcomes(labelled: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Per trip without high risk at its first instant: the conditions there, and whether it turned high later.

    ``known_high`` says so from readings before ``cutoff`` only. Both are null without a later instant to judge by.
    """
    known = F.col("event_timestamp") < F.lit(cutoff).cast("timestamp_ntz")
    instants = labelled.groupBy(*TRIP_KEY, "event_timestamp").agg(
        F.max(rules.environmental_risk() == "HIGH").alias("high"),
        F.max("temperature_c").alias("temperature_c"), F.max("humidity_pct").alias("humidity_pct"))
    latest = lambda *conditions: F.max(F.when(F.array_min(F.array(F.lit(True), *conditions)), F.col("event_timestamp")))
    trips = instants.groupBy(*TRIP_KEY).agg(
        F.min(F.struct("event_timestamp", "high", "temperature_c", "humidity_pct")).alias("first"),
        latest().alias("last"), latest(F.col("high")).alias("last_high"),
        latest(known).alias("last_known"), latest(F.col("high"), known).alias("last_known_high"))
    started = F.col("first.event_timestamp")
    turned = lambda last, high: F.when(F.col(last) > started, F.coalesce(F.col(high) > started, F.lit(False)))
    return trips.where(~F.col("first.high")).select(
        *TRIP_KEY, started.alias("started_at"), turned("last", "last_high").alias("turned_high"),
        turned("last_known", "last_known_high").alias("known_high"),
        _cell(F.col("first.temperature_c"), TEMPERATURES).alias("temperature"),
        _cell(F.col("first.humidity_pct"), HUMIDITIES).alias("humidity"))


def fit_forecast(outcomes: DataFrame) -> DataFrame:
    """The chance of turning high for every cell of temperature and humidity, from the trips whose outcome is known."""
    seen = outcomes.where(F.col("known_high").isNotNull()).groupBy("temperature", "humidity").agg(
        F.count("*").alias("trips"), F.count_if("known_high").alias("high"))
    number, width = F.col("id"), _cells(HUMIDITIES)
    grid = outcomes.sparkSession.range(_cells(TEMPERATURES) * width).select(
        F.floor(number / width).alias("temperature"), (number % width).alias("humidity"))
    cells = grid.join(seen, ["temperature", "humidity"], "left").fillna(0, ["trips", "high"])
    total = lambda c, *by: F.sum(c).over(Window.partitionBy(*by or [F.lit(0)]))
    chance = (total("high") + 0.5) / (total("trips") + 1)
    by_temperature = (total("high", "temperature") + WEIGHT * chance) / (total("trips", "temperature") + WEIGHT)
    return cells.select("temperature", "humidity", ((F.col("high") + WEIGHT * by_temperature) / (F.col("trips") + WEIGHT)).alias("risk_score"))


def early_risk_forecast(labelled: DataFrame, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Score the trips that start at or after ``cutoff`` with a model of what was known before.

    ``risk_score`` uses the readings at the trip's first instant alone.
    ``turned_high`` is what came of it, null without a later reading.
    """
    outcomes = trip_outcomes(labelled, cutoff)
    model = F.broadcast(fit_forecast(outcomes))  # one row for each cell
    new = outcomes.where(F.col("started_at") >= F.lit(cutoff).cast("timestamp_ntz"))
    return new.join(model, ["temperature", "humidity"]).select(*FORECAST_COLUMNS)


def pairs_in_order(forecast: DataFrame) -> DataFrame:
    """How good a forecast was, in one row: of all pairs of a trip that turned high and one that didn't, the share in which
    the first has the higher score (``in_order``; equal scores count half), and the number of each (``high``, ``other``)."""
    scores = forecast.groupBy("risk_score").agg(F.count_if("turned_high").alias("high"), F.count_if(~F.col("turned_high")).alias("other"))
    lower = Window.partitionBy(F.lit(0)).orderBy("risk_score").rowsBetween(Window.unboundedPreceding, -1)  # one row for each cell's score
    pairs = F.col("high") * (F.coalesce(F.sum("other").over(lower), F.lit(0)) + F.col("other") / 2)
    return scores.withColumn("pairs", pairs).agg(
        (F.sum("pairs") / F.nullif(F.sum("high") * F.sum("other"), F.lit(0))).alias("in_order"), F.sum("high").alias("high"), F.sum("other").alias("other"))
