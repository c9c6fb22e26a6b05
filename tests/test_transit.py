"""Transit family: each job against its SQL statement, plus hand-built cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from chillwatch.operators import transit as T
from chillwatch.plans import transit as P
from chillwatch.schemas import MARKET_PRICES, RAW_READINGS, ROUTE_DISTANCES

JOBS = ["risk_telemetry", "transit_arbitrage", "alternative_market_options", "ranked_alternatives",
        "reroute_recommendations", "latest_reroute_recommendations", "route_risk_exposure",
        "at_risk_containers", "vanished_containers", "dimension_misses", "duplicate_dimension_keys",
        "commodity_market_exposure"]


def test_recommendations_one_per_container(spark, medium_dir):
    recs = P.reroute_recommendations(spark, medium_dir)
    assert recs.count() == recs.select("container_id").distinct().count()


def test_ranking_is_gap_free_across_partitions(spark, medium_dir):
    ranked = P.ranked_alternatives(spark, medium_dir)
    per = ranked.groupBy("container_id").agg(F.count(F.lit(1)).alias("n"), F.max("route_rank").alias("m"),
                                             F.count_distinct("route_rank").alias("d"))
    assert per.where((F.col("n") != F.col("m")) | (F.col("n") != F.col("d"))).count() == 0


def _ts(h):
    return dt.datetime(2026, 3, 2, h, 0, 0)


def _cases(spark):
    # Invented readings, prices and routes for hand-worked cases.
    readings = [
        # A trip from N to M at 16 C is at risk (8 h shelf life on an 8 h route): fastest alternative.
        ("C1", "Avocado", "N", "M", 16.0, 60.0, 1.0, _ts(1), _ts(2)),
        # Same route at 13 C is WARNING: the nearest alternative wins.
        ("C2", "Avocado", "N", "M", 13.0, 60.0, 1.0, _ts(1), _ts(2)),
        # An older at-risk reading keeps winning after the container recovers.
        ("C3", "Avocado", "N", "M", 16.0, 60.0, 1.0, _ts(1), _ts(2)),
        ("C3", "Avocado", "N", "M", 5.0, 60.0, 1.0, _ts(3), _ts(4)),
        # No other market from P: no row even though at risk.
        ("C4", "Avocado", "P", "M", 5.0, 60.0, 1.0, _ts(1), _ts(2)),
        # Null destination: no alternative row.
        ("C5", "Avocado", "N", None, 16.0, 60.0, 1.0, _ts(1), _ts(2)),
        # Null temperature and humidity fall through to LOW / 48 h.
        ("C6", "Avocado", "N", "M", None, None, None, _ts(1), _ts(2)),
    ]
    routes = [("N", "M", 170.0, 8.0), ("N", "P", 210.0, 7.0), ("N", "S", 240.0, 6.0),
              ("P", "M", 150.0, 48.0), ("N", "G", None, None)]
    prices = [("Avocado", "M", Decimal("4.90"), Decimal("1.20")), ("Avocado", "S", Decimal("4.50"), Decimal("0.95")),
              ("Avocado", "P", Decimal("4.60"), Decimal("1.10"))]
    return (spark.createDataFrame(readings, RAW_READINGS), spark.createDataFrame(prices, MARKET_PRICES),
            spark.createDataFrame(routes, ROUTE_DISTANCES))


def test_hand_cases(spark):
    raw, prices, routes = _cases(spark)
    transit = T.transit_arbitrage(raw, prices, routes)
    by_id = {(r.container_id, r.event_timestamp): r for r in transit.collect()}
    c1 = by_id[("C1", _ts(1))]
    assert (c1.time_to_spoilage_hours, c1.container_status, c1.spoilage_arbitrage_value) == (8, "AT RISK", Decimal("0.98"))
    assert by_id[("C2", _ts(1))].container_status == "WARNING"
    c6 = by_id[("C6", _ts(1))]
    assert (c6.environmental_risk, c6.time_to_spoilage_hours, c6.container_status) == ("LOW", 48, "SAFE")
    recs = {r.container_id: r for r in T.reroute_recommendations(
        T.alternative_market_options(transit, prices, routes)).collect()}
    assert recs["C1"].alternative_market == "S" and recs["C1"].reroute_recommendation == "REROUTE RECOMMENDED"
    assert recs["C2"].alternative_market == "P" and recs["C2"].reroute_recommendation == "CONSIDER REROUTE"
    assert recs["C3"].alternative_market == "S" and recs["C3"].reroute_recommendation == "REROUTE RECOMMENDED"
    assert "C4" not in recs and "C5" not in recs
    assert recs["C6"].alternative_market == "P"  # null distance of G sorts last
    latest = {r.container_id: r for r in T.latest_reroute_recommendations(
        transit, T.alternative_market_options(transit, prices, routes)).collect()}
    assert latest["C3"].reroute_recommendation == "NO ACTION"


def test_duplicate_price_key_multiplies_rows(spark):
    raw, prices, routes = _cases(spark)
    doubled = prices.unionByName(prices.where(F.col("market") == "M"))
    n1 = T.transit_arbitrage(raw, prices, routes).count()
    n2 = T.transit_arbitrage(raw, doubled, routes).count()
    assert n2 - n1 == raw.where(F.col("destination") == "M").count()


def test_ties_follow_event_time_then_market(spark):
    # Invented readings. R5: two readings on one route, neither at risk, tie on distance:
    # the newest (SAFE) reading wins, so the label is NO ACTION even though the older one was WARNING.
    # R8: at risk on a 24 h route; two alternatives tie on travel time, the first market name wins.
    readings = [
        ("R5", "Avocado", "N", "M", 13.0, 60.0, 1.0, _ts(1), _ts(2)),
        ("R5", "Avocado", "N", "M", 5.0, 60.0, 1.0, _ts(3), _ts(4)),
        ("R8", "Avocado", "D", "J", 10.5, 60.0, 1.0, _ts(1), _ts(2)),
    ]
    routes = [("N", "M", 170.0, 8.0), ("N", "P", 210.0, 7.0), ("D", "J", 280.0, 24.0),
              ("D", "Chandigarh", 230.0, 6.0), ("D", "Agra", 230.0, 6.0)]
    prices = [("Avocado", "J", Decimal("4.80"), Decimal("1.15"))]
    raw = spark.createDataFrame(readings, RAW_READINGS)
    p, r = spark.createDataFrame(prices, MARKET_PRICES), spark.createDataFrame(routes, ROUTE_DISTANCES)
    transit = T.transit_arbitrage(raw, p, r)
    arb = {(x.container_id, x.event_timestamp): x for x in transit.collect()}
    assert arb[("R8", _ts(1))].container_status == "AT RISK"
    assert arb[("R8", _ts(1))].spoilage_arbitrage_value == Decimal("0.72")
    for options in (T.alternative_market_options(transit, p, r), T.reading_best_options(transit, p, r)):
        recs = {x.container_id: x for x in T.reroute_recommendations(options).collect()}
        assert recs["R5"].alternative_market == "P" and recs["R5"].reroute_recommendation == "NO ACTION"
        assert recs["R5"].temperature_c == 5.0
        assert recs["R8"].alternative_market == "Agra" and recs["R8"].reroute_recommendation == "REROUTE RECOMMENDED"
