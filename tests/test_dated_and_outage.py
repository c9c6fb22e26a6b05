"""Readings judged by dated logs, and readings repaired after an outage, against plain Python loops."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

from chillwatch.operators.outage import repair_readings
from chillwatch.plans import quality, transit
from chillwatch.schemas import RAW_COLUMNS
from chillwatch.sources.tables import read_inputs, read_table
from tests.trip_readings import trips_of


def over(value, limit):
    return value is not None and not value <= limit


def shelf_life(r):
    return next((hours for t, h, hours in ((15, 95, 8), (12, 90, 16), (10, 85, 24)) if over(r.temperature_c, t) or over(r.humidity_pct, h)), 48)


def in_force(log, key, at, known_by=None):
    if None in (*key, at):
        return None
    fits = [c for c in log[key] if c.effective_from and c.effective_from <= at and (known_by is None or c.recorded_at <= known_by)]
    return max(fits, key=lambda c: (c.effective_from, c.change_id), default=None)


def judge(r, price, route):
    hours, travel = shelf_life(r), route and route.travel_time_hours
    at_risk = travel is not None and hours <= travel
    status = "AT RISK" if at_risk else "WARNING" if over(r.temperature_c, 12) or over(r.humidity_pct, 90) else "SAFE"
    if not (at_risk and price and price.quality_premium is not None and price.quality_premium > 1):
        return status, Decimal("0.00")
    value = price.price_per_kg
    return status, None if value is None else (value * (price.quality_premium - 1)).quantize(Decimal("0.01"), ROUND_HALF_UP)


def test_dated_judgement_and_late_changes(spark, medium_dir):
    raw, prices, routes = (df.collect() for df in read_inputs(spark, medium_dir, "raw_readings", "price_changes", "route_changes"))
    price_log, route_log = defaultdict(list), defaultdict(list)
    for c in prices:
        price_log[c.commodity, c.market].append(c)
    for c in routes:
        route_log[c.origin, c.market].append(c)
    want, groups = Counter(), defaultdict(list)
    for r in raw:
        both = [(in_force(price_log, (r.commodity, r.destination), r.event_timestamp, by), in_force(route_log, (r.origin, r.destination), r.event_timestamp, by))
                for by in (r.ingested_at, None)]
        known, final = judge(r, *both[0]), judge(r, *both[1])
        price, route = both[1]
        want[str((r.container_id, r.event_timestamp, price and price.change_id, route and route.change_id, route and route.distance_km, shelf_life(r), *final))] += 1
        groups[r.event_timestamp and r.event_timestamp.date(), r.commodity, r.origin, r.destination].append((known, final))
    found = transit.dated_transit_arbitrage(spark, medium_dir).collect()
    assert Counter(str((r.container_id, r.event_timestamp, r.price_change_id, r.route_change_id, r.distance_km, r.time_to_spoilage_hours,
                        r.container_status, r.spoilage_arbitrage_value)) for r in found) == want
    risk = lambda pair: (pair[0][0] == "AT RISK", pair[1][0] == "AT RISK")
    impact = {key: (len(rows), sum(risk(p) == (False, True) for p in rows), sum(risk(p) == (True, False) for p in rows),
                    *(sum((p[k][1] or 0 for p in rows), Decimal(0)) for k in (0, 1)))
              for key, rows in groups.items() if any(a != b for a, b in rows)}
    assert {tuple(r[:4]): tuple(r[4:]) for r in transit.late_change_impact(spark, medium_dir).collect()} == impact and impact


def test_repair_after_an_outage(spark, medium_dir):
    raw = read_inputs(spark, medium_dir, "raw_readings")[0].collect()
    missing = lambda v: v is None or math.isnan(v)
    want = Counter()
    for readings in trips_of(raw).values():
        for r in readings:
            row = r.asDict()
            for c in ("temperature_c", "humidity_pct"):
                seen = [(o.event_timestamp, o[c]) for o in readings if not missing(o[c])]
                if missing(r[c]):
                    upto, later = [s for s in seen if s[0] <= r.event_timestamp], [s for s in seen if s[0] > r.event_timestamp]
                    row[c] = max(upto)[1] if upto else max(later, key=lambda s: (-(s[0] - r.event_timestamp), s[1]))[1] if later else None
            if row["temperature_c"] is not None and row["humidity_pct"] is not None:
                want[str((*(row[c] for c in RAW_COLUMNS), missing(r.temperature_c), missing(r.humidity_pct)))] += 1
    found = quality.recover_sensor_outage(spark, medium_dir)
    assert Counter(str(tuple(r)) for r in found.collect()) == want
    assert found.where("temperature_filled OR humidity_filled").count() > 0


def test_values_are_carried_across_days_not_hours(spark, medium_dir):
    # Most hours have one reading, so a table by hour is as large as the readings.
    plan = repair_readings(read_table(spark, medium_dir, "raw_readings"))._jdf.queryExecution().optimizedPlan().toString()
    assert "date_trunc(hour" not in plan
