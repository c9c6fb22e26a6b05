"""Trips and their spoilage against plain Python loops over the same readings."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from chillwatch.operators import rate, trips
from chillwatch.plans import trips as plans
from chillwatch.schemas import RAW_READINGS
from chillwatch.sources.tables import read_table
from tests.conftest import data_root
from tests.trip_readings import trips_of

PRICES = {c: (float(p), float(s)) for c, p, s in rate.DEFAULT_PRICES}


def hourly_rate(r):
    over = lambda v, limit: v is not None and (math.isnan(v) or v > limit)
    t, h = (None if v is None else round(v, 2) for v in (r.temperature_c, r.humidity_pct))
    return 0.18 if over(t, 12) or over(h, 85) else 0.08 if over(t, 8) else 0.02


def losses(readings):
    """(hours, high-risk hours, share left, since when the secondary market pays more) of one trip."""
    rates = {}
    for r in readings:
        rates[r.event_timestamp] = max(rates.get(r.event_timestamp, 0), hourly_rate(r))
    primary, secondary = PRICES[readings[0].commodity]
    times, share, hours, high, since = sorted(rates), 1.0, 0.0, 0.0, None
    for at, following in zip(times, [*times[1:], None]):
        if since is None and primary * share < secondary:
            since = at
        if following:
            held = (following - at) / dt.timedelta(hours=1)
            share, hours, high = share * (1 - rates[at]) ** held, hours + held, high + held * (rates[at] == 0.18)
    return hours, high, share, since


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_readings(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    if not os.path.exists(data_dir):
        pytest.skip("no such table folder")
    want = trips_of(read_table(spark, data_dir, "raw_readings").collect())
    history = plans.container_trip_history(spark, data_dir).collect()
    assert {tuple(r) for r in history} == {
        (*key, rs[0].commodity, rs[0].origin, rs[0].destination, rs[0].event_timestamp, rs[-1].event_timestamp, len(rs))
        for key, rs in want.items()} and len(history) == len(want)
    found = {(r.container_id, r.trip_no): r for r in plans.trip_spoilage_loss(spark, data_dir).collect()}
    assert set(found) == {key for key, rs in want.items() if rs[0].commodity in PRICES}
    for key, r in found.items():
        hours, high, share, since = losses(want[key])
        assert (r.trip_hours, r.high_risk_hours, r.remaining_share) == pytest.approx((hours, high, share), rel=1e-9, abs=1e-9)
        assert r.payout_per_kg == pytest.approx(PRICES[r.commodity][0] * share, rel=1e-9) and r.secondary_better_from == since


def readings(spark, rows):
    base = dt.datetime(2026, 4, 1)
    return spark.createDataFrame([(c, "Mango", o, d, t, 50.0, 0.1, base + dt.timedelta(hours=h), base) for c, o, d, t, h in rows], RAW_READINGS)


def test_one_hour_at_a_constant_rate_pays_what_the_rate_model_says(spark):
    raw = readings(spark, [("a", "X", "Y", 13.0, 0), ("a", "X", "Y", 13.0, 1)])
    prices = rate.price_list(spark)
    row = trips.spoilage_loss(trips.label_trips(trips.trip_readings(raw)), prices).first()
    paid = rate.rate_arbitrage(rate.spoilage_risk(rate.clean_telemetry(raw)), prices).first()
    assert round(row.payout_per_kg, 2) == float(paid.expected_primary_payout_usd) and row.payout_per_kg == pytest.approx(3.2 * 0.82)


def test_repeats_and_order_change_only_the_number_of_readings(spark):
    raw = readings(spark, [("a", "X", "Y", 13.0, h / 3) for h in range(20)] + [("A", "X", None, 5.0, 7), ("a", "X", "Y", 9.0, 8), ("a", "X", "Y", 9.0, 8.5)])
    twice = raw.union(raw.where("temperature_c > 10")).orderBy(F.rand(1)).repartition(5)
    run = lambda df: trips.label_trips(trips.trip_readings(df))
    numbers = lambda df: sorted((r.trip_no, r.readings) for r in trips.trip_history(run(df)).collect())
    assert numbers(raw) == [(1, 20), (2, 1), (3, 2)] and numbers(twice) == [(1, 40), (2, 1), (3, 2)]
    lost = lambda df: [(r.trip_no, round(r.remaining_share, 12), r.secondary_better_from)
                       for r in trips.spoilage_loss(run(df), rate.price_list(spark)).orderBy("trip_no").collect()]
    assert lost(raw) == lost(twice)

