"""The best market in reach of each trip, against a plain Python search."""

from __future__ import annotations

import heapq
import math
from decimal import Decimal

from chillwatch.operators import reach
from chillwatch.plans import trips
from chillwatch.schemas import ROUTE_DISTANCES
from chillwatch.sources.tables import read_inputs
from tests.test_dated_and_outage import shelf_life
from tests.trip_readings import trips_of


def roads_of(routes):
    roads = {}
    for r in routes:
        hours = r.travel_time_hours
        if None not in (r.origin, r.market, hours) and not math.isnan(hours) and hours >= 0:
            roads[r.origin, r.market] = min(hours, roads.get((r.origin, r.market), math.inf))
    return roads


def hours_from(origin, roads):
    found, queue = {}, [(0.0, origin)]
    while queue:
        hours, here = heapq.heappop(queue)
        if here not in found:
            found[here] = hours
            for (a, b), more in roads.items():
                if a == here:
                    heapq.heappush(queue, (hours + more, b))
    found.pop(origin)
    return found


def test_best_reachable_market(spark, medium_dir):
    raw, prices, routes = (df.collect() for df in read_inputs(spark, medium_dir, "raw_readings", "market_prices", "route_distances"))
    roads, pays = roads_of(routes), {}
    for p in prices:
        if None not in (p.commodity, p.market, p.price_per_kg, p.quality_premium):
            pays[p.commodity, p.market] = max(p.price_per_kg * p.quality_premium, pays.get((p.commodity, p.market), Decimal(0)))
    reached = {o: hours_from(o, roads) for o in {r.origin for r in raw}}
    want, detours = {}, 0
    for key, readings in trips_of(raw).items():
        first, life = readings[0], min(map(shelf_life, readings))
        options = {m: (pays[first.commodity, m], h) for m, h in reached[first.origin].items() if h < life and (first.commodity, m) in pays}
        best = min(options, key=lambda m: (-options[m][0], options[m][1], m.encode()), default=None)
        want[key] = (life, options.get(first.destination, (None,))[0], best, *options.get(best, (None, None)))
    found = trips.best_reachable_market(spark, medium_dir).collect()
    assert {(r.container_id, r.trip_no): (r.shelf_life_hours, r.destination_pay, r.best_market, r.best_pay, r.best_hours) for r in found} == want
    assert len(found) == len(want)
    for r in found:
        if r.route:
            assert (r.route[0], r.route[-1]) == (r.origin, r.best_market) and sum(roads[leg] for leg in zip(r.route, r.route[1:])) == r.best_hours
            detours += len(r.route) > 2
    assert detours


def test_ways_with_odd_roads(spark):
    rows = [("a", "b", 5.0), ("b", "c", 0.0), ("c", "a", 0.0), ("a", "c", 6.0), ("c", "d", 3.0), ("a", "a", 0.0), ("d", "e", math.nan),
            ("d", "f", -1.0), ("d", None, 1.0), (None, "g", 1.0), ("d", "h", None), ("d", "i", 2.0), ("a", "b", 7.0)]
    table = lambda rows: spark.createDataFrame([(o, m, 1.0, h) for o, m, h in rows], ROUTE_DISTANCES)
    found = {(r.origin, r.market): (r.hours, r.route) for r in reach.fastest_ways(table(rows), 10.0).collect()}
    assert {m: found[o, m] for o, m in found if o == "a"} == {"b": (5.0, ["a", "b"]), "c": (5.0, ["a", "b", "c"]), "d": (8.0, ["a", "b", "c", "d"])}
    assert found["c", "i"] == (5.0, ["c", "d", "i"]) and not {"e", "f", "g", "h", None} & {m for _, m in found}
    assert reach.fastest_ways(table([]), 10.0).count() == 0
