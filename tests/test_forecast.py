"""The risk forecast: accuracy on later trips, and what it may not look at."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from chillwatch.operators import forecast, trips
from chillwatch.plans import trips as plans
from chillwatch.schemas import RAW_READINGS
from chillwatch.sources.tables import read_table
from tests.trip_readings import trips_of


def over(value, limit):
    return value is not None and not value <= limit


def high(r):
    return over(r.temperature_c, 12) or over(r.humidity_pct, 90)


def test_outcomes_and_accuracy(spark, medium_dir):
    found = {(r.container_id, r.trip_no): r for r in plans.early_risk_forecast(spark, medium_dir).collect()}
    want = {}
    for key, rs in trips_of(read_table(spark, medium_dir, "raw_readings").collect()).items():
        start = rs[0].event_timestamp
        if start >= forecast.DEFAULT_CUTOFF and not any(high(r) for r in rs if r.event_timestamp == start):
            later = [high(r) for r in rs if r.event_timestamp > start]
            want[key] = (start, any(later) if later else None)
    assert {k: (r.started_at, r.turned_high) for k, r in found.items()} == want
    assert all(0 <= r.risk_score <= 1 for r in found.values())
    turned, calm = ([r.risk_score for r in found.values() if r.turned_high is t] for t in (True, False))
    in_order = sum((a > b) + (a == b) / 2 for a in turned for b in calm) / (len(turned) * len(calm))
    measured = forecast.pairs_in_order(spark.createDataFrame(list(found.values()))).first()
    assert measured.in_order == pytest.approx(in_order) and in_order > 0.9 and (measured.high, measured.other) == (len(turned), len(calm))


def test_later_readings_never_change_a_score(spark, medium_dir):
    labelled = trips.label_trips(trips.trip_readings(read_table(spark, medium_dir, "raw_readings"))).checkpoint()
    start = F.min("event_timestamp").over(trips.Window.partitionBy(*trips.TRIP_KEY))
    later = (F.col("event_timestamp") > start) & (F.col("event_timestamp") >= F.lit(forecast.DEFAULT_CUTOFF).cast("timestamp_ntz"))
    changed = labelled.select("*", later.alias("later")).withColumns(
        {c: F.when(F.col("later"), v).otherwise(F.col(c)) for c, v in (("temperature_c", 40.0), ("humidity_pct", None))})
    scores = lambda df: {r[:3] + (r.risk_score,) for r in forecast.early_risk_forecast(df).collect()}
    assert scores(labelled) == scores(changed)


def test_without_earlier_trips_every_score_is_even(spark):
    raw = spark.createDataFrame([("a", "Mango", "X", "Y", None, 50.0, None, forecast.DEFAULT_CUTOFF, forecast.DEFAULT_CUTOFF)], RAW_READINGS)
    rows = forecast.early_risk_forecast(trips.label_trips(trips.trip_readings(raw))).collect()
    assert [(r.risk_score, r.turned_high) for r in rows] == [(0.5, None)]
    assert forecast.early_risk_forecast(trips.label_trips(trips.trip_readings(raw.limit(0)))).count() == 0
