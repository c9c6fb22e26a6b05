"""Rate family, data checks and fleet summaries against their SQL statements."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from chillwatch import sql_statements
from chillwatch.operators import quality as Q
from chillwatch.operators import rate as R
from chillwatch.operators import summary as S
from chillwatch.plans import quality as QP
from chillwatch.plans import summary as SP
from chillwatch.schemas import RAW_READINGS
from tests.compare import assert_same_rows, duck

RATE_JOBS = ["clean_telemetry", "spoilage_risk", "rate_arbitrage", "arbitrage_alerts", "daily_health_mix",
             "container_reroute_gain", "family_tier_crosstab"]
QUALITY_JOBS = ["check_not_null", "check_accepted_values", "transit_model_build", "rate_model_build"]
SUMMARY_JOBS = ["container_summary", "container_latest_reading", "duplicate_readings", "hourly_conditions",
                "daily_temperature_excursions"]


@pytest.mark.parametrize("job", SUMMARY_JOBS)
def test_summary_matches_sql(spark, medium_dir, job):
    assert_same_rows(getattr(SP, job)(spark, medium_dir), duck(medium_dir), sql_statements.statement(job))


def _reading(cid, t, h, ts_hour=1, commodity="Avocado"):
    ts = dt.datetime(2026, 3, 2, ts_hour)
    return (cid, commodity, "A", "B", t, h, 1.0, ts, ts)


@pytest.mark.parametrize("t,h,rate,health", [
    (8.0, 85.0, "0.02", "OPTIMAL"), (8.01, 60.0, "0.08", "MEDIUM_RISK"), (12.004, 60.0, "0.08", "MEDIUM_RISK"),
    (12.005, 60.0, "0.18", "HIGH_RISK"), (5.0, 85.5, "0.18", "HIGH_RISK"), (None, None, "0.02", "OPTIMAL"),
    (None, 96.0, "0.18", "HIGH_RISK"), (float("nan"), 60.0, "0.18", "HIGH_RISK"),
])
def test_rate_thresholds(spark, t, h, rate, health):
    raw = spark.createDataFrame([_reading("c1", t, h)], RAW_READINGS)
    row = R.spoilage_risk(R.clean_telemetry(raw)).first()
    assert row.hourly_spoilage_rate == Decimal(rate) and row.container_health_status == health
    assert row.container_id == "C1"


def test_margin_tables_and_alert_rounding(spark):
    raw = spark.createDataFrame([_reading("a", 16.0, 60.0, commodity=c) for c in ("Avocado", "Mango", "Banana", "Kiwi")],
                                RAW_READINGS)
    arb = {r.commodity: r for r in R.rate_arbitrage(R.spoilage_risk(R.clean_telemetry(raw)), R.price_list(spark)).collect()}
    assert "Kiwi" not in arb  # unlisted commodity disappears in the inner join
    assert (arb["Avocado"].expected_primary_payout_usd, arb["Avocado"].arbitrage_margin_usd) == (Decimal("3.69"), Decimal("0.11"))
    assert arb["Banana"].decision_action == "MAINTAIN_ROUTE"
    # A margin of 0.004 recommends a reroute but rounds to 0.00 and raises no alert.
    prices = R.price_list(spark, prices=(("Avocado", Decimal("1.80"), Decimal("1.48")),))
    tiny = R.rate_arbitrage(R.spoilage_risk(R.clean_telemetry(raw)), prices)
    row = tiny.first()
    assert row.decision_action == "RECOMMEND_REROUTE" and row.arbitrage_margin_usd == Decimal("0.00")
    assert R.arbitrage_alerts(tiny).count() == 0


def test_one_null_humidity_fails_the_transit_build(spark, medium_dir):
    from chillwatch.sources.tables import read_table
    raw = read_table(spark, medium_dir, "raw_readings").where(F.col("humidity_pct").isNotNull()
                                                              & F.col("temperature_c").isNotNull()
                                                              & F.col("container_id").isNotNull()
                                                              & F.col("commodity").isNotNull()
                                                              & F.col("event_timestamp").isNotNull())
    prices, routes = read_table(spark, medium_dir, "market_prices"), read_table(spark, medium_dir, "route_distances")
    assert QP.build_transit(raw, prices, routes).passed()
    bad = raw.unionByName(spark.createDataFrame([_reading("X", 5.0, None)], RAW_READINGS))
    build = QP.build_transit(bad, prices, routes)
    assert not build.passed()
    with pytest.raises(Q.DataCheckFailed):
        Q.require_all_passed(build.report)
    assert spark.table("reroute_recommendations").count() > 0  # models are published as views


def test_summary_mean_is_partition_independent(spark, medium_dir):
    from chillwatch.sources.tables import read_table
    raw = read_table(spark, medium_dir, "raw_readings")
    a = S.container_summary(raw).collect()
    b = S.container_summary(raw.repartition(13)).collect()
    key = lambda r: (r.container_id or "", r.commodity or "")
    assert sorted(a, key=key) == sorted(b, key=key) or all(
        str(x) == str(y) for x, y in zip(sorted(a, key=key), sorted(b, key=key)))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_active_containers_within_error(spark, folder):
    from tests.conftest import data_root
    medium_dir = f"{data_root()}/{folder}"
    con = duck(medium_dir)
    exact = dict(((str(d), c), n) for d, c, n in con.execute(
        "SELECT CAST(event_timestamp AS DATE), commodity, count(DISTINCT upper(container_id)) FROM raw_readings "
        "WHERE container_id IS NOT NULL AND event_timestamp IS NOT NULL GROUP BY 1, 2").fetchall())
    got = SP.approx_active_containers(spark, medium_dir).collect()
    assert len(got) == len(exact)
    ok = sum(abs(r.containers - exact[(str(r.day), r.commodity)]) <= max(2, 0.1 * exact[(str(r.day), r.commodity)])
             for r in got)
    assert ok >= 0.95 * len(got)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_lag_quantiles_are_close_in_rank(spark, folder):
    from tests.conftest import data_root
    medium_dir = f"{data_root()}/{folder}"
    con = duck(medium_dir)
    lags = {}
    for day, lag in con.execute(
            "SELECT CAST(ingested_at AS DATE), epoch_us(ingested_at) - epoch_us(event_timestamp) FROM raw_readings "
            "WHERE event_timestamp IS NOT NULL").fetchall():
        lags.setdefault(str(day), []).append(lag / 1e6)
    for r in SP.ingest_lag_quantiles(spark, medium_dir).collect():
        values = sorted(lags[str(r.day)])
        assert r.readings == len(values)
        for q, v in ((0.5, r.p50_lag_s), (0.95, r.p95_lag_s), (0.99, r.p99_lag_s)):
            assert v in values
            lo, hi = values.index(v) + 1, len(values) - values[::-1].index(v)
            target, slack = q * len(values), 0.01 * len(values) + 1
            assert lo - slack <= target <= hi + slack


def test_means_of_tiny_and_huge_values(spark):
    rows = [("tiny", 1e-13), ("tiny", 3e-13), ("tiny", None), ("huge", 1e30), ("huge", 3e30), ("mixed", 0.1), ("mixed", 0.2), ("mixed", 1e16),
            ("nan", float("nan")), ("nan", 1.0), ("inf", float("inf")), ("inf", 1.0), ("none", None)]
    found = dict(spark.createDataFrame(rows, "k string, v double").groupBy("k").agg(S.exact_mean("v")).collect())
    assert found.pop("none") is None and math.isnan(found.pop("nan"))
    assert found == {"tiny": 2e-13, "huge": 2e30, "mixed": pytest.approx((1e16 + 0.3) / 3, rel=1e-15), "inf": math.inf}
