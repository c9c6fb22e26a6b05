"""Alerts: SQL statements, fingerprint properties, run sequences and the run-log replay."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from chillwatch import sql_statements
from chillwatch.operators import alerts as A
from chillwatch.plans import alerts as P
from chillwatch.schemas import RAW_READINGS
from chillwatch.sources.tables import read_table
from tests.compare import duck

JOBS = ["actionable_alerts", "alert_priority", "alert_blocks", "alert_counts", "alert_digest", "quality_gate"]


def test_fingerprint_ignores_order_and_sees_changes(spark, medium_dir):
    alerts = P.actionable_alerts(spark, medium_dir).checkpoint()
    base = A.fingerprint(alerts).first()
    assert base.alerts == alerts.count() and len(base.signature) == 64
    assert A.fingerprint(alerts.repartition(7).orderBy(F.rand(3))).first().signature == base.signature
    # 1.10 and 1.1 are the same number.
    recast = alerts.withColumn("price_per_kg", F.col("price_per_kg").cast("decimal(12,4)"))
    assert A.fingerprint(recast).first().signature == base.signature
    one_less = alerts.where(F.col("container_id") != alerts.select(F.min("container_id")).first()[0])
    assert A.fingerprint(one_less).first().signature != base.signature
    nudged = alerts.withColumn("temperature_c", F.when(F.col("container_id") == alerts.select(
        F.max("container_id")).first()[0], F.col("temperature_c") + 0.001).otherwise(F.col("temperature_c")))
    assert A.fingerprint(nudged).first().signature != base.signature
    nulled = alerts.withColumn("price_per_kg", F.lit(None).cast("decimal(10,2)"))
    assert A.fingerprint(nulled).first().signature != base.signature
    assert A.fingerprint(alerts.where(F.lit(False))).first().asDict() == {"alerts": 0, "signature": ""}


def test_change_decision_table(spark):
    fp = spark.createDataFrame([(3, "abc")], "alerts long, signature string")
    empty = spark.createDataFrame([(0, "")], "alerts long, signature string")
    d = lambda f, prev, ok=True: tuple(A.change_decision(f, prev, ok).first())
    assert d(fp, None) == (3, "abc", True, True, "abc")
    assert d(fp, "abc") == (3, "abc", False, False, "abc")
    assert d(fp, "old") == (3, "abc", True, True, "abc")
    assert d(fp, "old", ok=False) == (3, "abc", True, False, "old")
    assert d(empty, "abc") == (0, "", False, False, "")


def _clean_inputs(spark, medium_dir):
    raw = read_table(spark, medium_dir, "raw_readings").where(
        F.col("container_id").isNotNull() & F.col("commodity").isNotNull() & F.col("temperature_c").isNotNull()
        & F.col("humidity_pct").isNotNull() & F.col("event_timestamp").isNotNull())
    return raw, read_table(spark, medium_dir, "market_prices"), read_table(spark, medium_dir, "route_distances")


def test_run_sequence(spark, medium_dir, tmp_path):
    raw, prices, routes = _clean_inputs(spark, medium_dir)
    outbox, state = str(tmp_path / "outbox"), str(tmp_path / "state")
    run = lambda r, ok=True: P.run_alerts(r, prices, routes, outbox, state, send_ok=ok).collect()
    first = run(raw)
    assert len(first) == 1 and first[0].alerts > 0 and first[0].body.startswith("REROUTE ALERT\n")
    assert run(raw) == []  # unchanged set: nothing sent
    hot = raw.withColumn("temperature_c", F.col("temperature_c") + 0.5)
    assert run(hot, ok=False) == []  # changed but delivery fails: state kept
    assert len(run(hot)) == 1  # retried on the next run
    nothing = raw.where(F.lit(False))
    assert run(nothing) == [] and P.read_state(spark, state) == ""
    assert len(run(hot)) == 1  # an empty run re-arms a set sent before
    # Made-up reading with a null humidity closes the gate: nothing sent, state unchanged.
    bad = hot.unionByName(spark.createDataFrame(
        [("X1", "Mango", "A", "B", 5.0, None, 1.0, dt.datetime(2026, 3, 2), dt.datetime(2026, 3, 2))], RAW_READINGS))
    before = P.read_state(spark, state)
    assert run(bad) == [] and P.read_state(spark, state) == before
    # Three sends in all: the first set, the changed set, and the same changed set again after re-arming.
    assert spark.read.parquet(outbox).count() == 3


def _brute_force_replay(data_dir):
    con = duck(data_dir)
    con.execute("CREATE TABLE all_raw AS SELECT * FROM read_parquet('%s/raw_readings.parquet')" % data_dir)
    runs = con.execute("SELECT DISTINCT run_id, started_at, send_ok FROM alert_runs ORDER BY started_at, run_id").fetchall()
    sql = sql_statements.statement("actionable_alerts")
    state, out = None, {}
    for run_id, started, send_ok in runs:
        con.execute(f"CREATE OR REPLACE VIEW raw_readings AS SELECT * FROM all_raw WHERE ingested_at <= TIMESTAMP '{started}'")
        rows = con.execute(f"SELECT * FROM ({sql})").fetchall()
        fails = con.execute("SELECT count(*) FROM raw_readings WHERE container_id IS NULL OR commodity IS NULL OR "
                            "temperature_c IS NULL OR humidity_pct IS NULL OR event_timestamp IS NULL").fetchone()[0]
        gate = fails == 0
        alerts, urgent = len(rows), sum(1 for r in rows if r[-1] == "REROUTE RECOMMENDED")
        current = frozenset(rows)
        changed = sent = False
        if gate:
            if alerts == 0:
                state = ""
            else:
                changed = state is None or state == "" or state != current
                if changed and send_ok:
                    sent, state = True, current
        out[run_id] = (gate, alerts, urgent, changed, sent)
    return out


def test_replay_matches_brute_force(spark, small_dir):
    want = _brute_force_replay(small_dir)
    got = {r.run_id: (r.gate_passed, r.alerts, r.urgent, r.changed, r.sent)
           for r in P.alert_run_replay(spark, small_dir).collect()}
    assert got == want
