"""Property tests: the threshold rules against a plain-Python statement of them, and
recommendations that do not depend on partitioning."""

from __future__ import annotations

import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chillwatch.functions import rules
from chillwatch.operators import transit as T
from chillwatch.sources.tables import read_table


def _gt(x, bound):
    """SQL comparison: null never matches, NaN is above every number."""
    if x is None:
        return None
    return True if math.isnan(x) else x > bound


def _or(a, b):
    if a is True or b is True:
        return True
    return None if a is None or b is None else False


def py_risk(t, h):
    if _or(_gt(t, 12), _gt(h, 90)):
        return "HIGH"
    if _or(_gt(t, 10), _gt(h, 85)):
        return "MEDIUM"
    return "LOW"


def py_hours(t, h):
    for temp, hum, hours in ((15, 95, 8), (12, 90, 16), (10, 85, 24)):
        if _or(_gt(t, temp), _gt(h, hum)):
            return hours
    return 48


def py_health(t, h):
    if _or(_gt(t, 12), _gt(h, 85)):
        return "HIGH_RISK"
    if _gt(t, 8):
        return "MEDIUM_RISK"
    return "OPTIMAL"


values = st.one_of(st.none(), st.just(float("nan")),
                   st.sampled_from([8.0, 8.01, 10.0, 10.01, 12.0, 12.004, 12.01, 15.0, 15.01, 85.0, 85.5, 90.0,
                                    95.0, 95.5]),
                   st.floats(min_value=-40, max_value=160, allow_nan=False))


@settings(max_examples=40, deadline=None)
@given(st.lists(st.tuples(values, values), min_size=1, max_size=40))
def test_rules_match_python(spark, pairs):
    df = spark.createDataFrame(pairs, "t double, h double")
    got = df.select("t", "h", rules.environmental_risk("t", "h").alias("risk"),
                    rules.time_to_spoilage("t", "h").alias("hours"),
                    rules.health_status("t", "h").alias("health")).collect()
    for r in got:
        assert r.risk == py_risk(r.t, r.h)
        assert r.hours == py_hours(r.t, r.h)
        assert r.health == py_health(r.t, r.h)


def test_recommendations_ignore_partitioning(spark, small_dir):
    raw = read_table(spark, small_dir, "raw_readings")
    prices, routes = read_table(spark, small_dir, "market_prices"), read_table(spark, small_dir, "route_distances")

    def recs(r):
        transit = T.transit_arbitrage(r, prices, routes)
        return T.reroute_recommendations(T.reading_best_options(transit, prices, routes))

    a, b = recs(raw), recs(raw.repartition(13, F.rand(7)))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
