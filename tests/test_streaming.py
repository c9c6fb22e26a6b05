"""Streaming jobs equal their batch counterparts, across a stop and a restart."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from chillwatch.operators import ingest as I
from chillwatch.operators import rate as R
from chillwatch.operators import summary as S
from chillwatch.operators import transit as T
from chillwatch.plans import streams as SP
from chillwatch.sources import sinks
from chillwatch.sources.messages import stored_messages
from chillwatch.sources.tables import read_stream, read_table
from chillwatch.streaming import jobs as J
from tests.compare import duck, normalise


def _split(src_dir, dst_dir, table, order_col, parts=3):
    """Copy ``table`` into ``dst_dir/<table>.parquet/`` as ``parts`` files; return their paths."""
    con = duck(src_dir)
    n = con.execute(f"SELECT count(*) FROM {table}").fetchone()[0]
    folder = os.path.join(dst_dir, f"{table}.parquet")
    os.makedirs(folder, exist_ok=True)
    staged = []
    for i in range(parts):
        path = os.path.join(dst_dir, f"staged-{table}-{i}.parquet")
        con.execute(f"COPY (SELECT * FROM {table} ORDER BY {order_col} LIMIT {n // parts + 1} "
                    f"OFFSET {i * (n // parts + 1)}) TO '{path}' (FORMAT parquet)")
        staged.append(path)
    return folder, staged


def _land(staged, folder, i):
    os.replace(staged[i], os.path.join(folder, f"part-{i}.parquet"))


def _same(a, b):
    assert normalise(a.collect()) == normalise(b.select(*a.columns).collect())


@pytest.fixture()
def split_raw(small_dir, tmp_path):
    d = str(tmp_path)
    folder, staged = _split(small_dir, d, "raw_readings", "ingested_at")
    for t in ("market_prices", "route_distances"):
        duck(small_dir).execute(f"COPY {t} TO '{d}/{t}.parquet' (FORMAT parquet)")
    return d, folder, staged


def test_transit_and_alert_streams_restart(spark, split_raw):
    d, folder, staged = split_raw
    _land(staged, folder, 0)
    _land(staged, folder, 1)
    prices, routes = read_table(spark, d, "market_prices"), read_table(spark, d, "route_distances")
    out, ckpt = f"{d}/out-transit", f"{d}/ckpt-transit"
    aout, ackpt = f"{d}/out-alerts", f"{d}/ckpt-alerts"
    run = lambda: (J.start_transit_arbitrage(read_stream(spark, d, "raw_readings", 1), prices, routes, out, ckpt),
                   J.start_arbitrage_alerts(read_stream(spark, d, "raw_readings", 1), R.price_list(spark), aout, ackpt))
    for q in run():
        q.awaitTermination()
    _land(staged, folder, 2)
    for q in run():
        q.awaitTermination()
    raw = read_table(spark, d, "raw_readings")
    _same(spark.read.parquet(out), T.transit_arbitrage(raw, prices, routes))
    _same(spark.read.parquet(aout), R.arbitrage_alerts(R.rate_arbitrage(
        R.spoilage_risk(R.clean_telemetry(raw)), R.price_list(spark))))


def test_summary_stream_restart_and_compaction(spark, split_raw):
    d, folder, staged = split_raw
    _land(staged, folder, 0)
    table, ckpt = f"{d}/summary", f"{d}/ckpt-summary"
    J.start_container_summary(read_stream(spark, d, "raw_readings", 1), table, ckpt).awaitTermination()
    first = J.compact_summary(spark, table)
    assert first is not None
    _land(staged, folder, 1)
    _land(staged, folder, 2)
    J.start_container_summary(read_stream(spark, d, "raw_readings", 1), table, ckpt).awaitTermination()
    want = S.container_summary(read_table(spark, d, "raw_readings"))
    _same(J.read_summary(spark, table), want)
    assert J.compact_summary(spark, table) > first
    _same(J.read_summary(spark, table), want)


def test_ingest_and_router_streams_restart(spark, small_dir, tmp_path):
    d = str(tmp_path)
    folder, staged = _split(small_dir, d, "sensor_messages", '"partition", "offset"')
    tables = (f"{d}/raw", f"{d}/dead", f"{d}/rejects")
    route_tables = (f"{d}/telemetry", f"{d}/dead_routed")
    def run():
        J.start_ingest(stored_messages(spark, d, 1), *tables, f"{d}/ckpt-ingest",
                       raw_table_name="streamed_readings_test").awaitTermination()
        J.start_router(stored_messages(spark, d, 1), *route_tables, f"{d}/ckpt-router").awaitTermination()
    _land(staged, folder, 0)
    run()
    _land(staged, folder, 1)
    _land(staged, folder, 2)
    run()
    run()  # nothing new: nothing repeated
    classified = I.classify(read_table(spark, d, "sensor_messages"))
    loaded = J.read_raw(spark, tables[0])
    _same(loaded.drop("ingested_at"), I.loadable_readings(classified).drop("ingested_at"))
    assert sinks.read_loads(spark, tables[1]).count() == classified.where(~F.col("is_valid")).count()
    assert sinks.read_loads(spark, tables[2]).count() == classified.where(F.col("load_reason").isNotNull()).count()
    assert spark.table("streamed_readings_test").count() == loaded.count()
    spark.sql("DROP TABLE streamed_readings_test")
    telemetry = sinks.read_loads(spark, route_tables[0])
    dead = sinks.read_loads(spark, route_tables[1])
    assert telemetry.count() + dead.count() == classified.count()
    assert telemetry.select("partition", "offset").distinct().count() == telemetry.count()


def test_plan_level_streams_equal_batch(spark, small_dir):
    raw = read_table(spark, small_dir, "raw_readings")
    _same(SP.stream_container_summary(spark, small_dir), S.container_summary(raw))
    msgs = read_table(spark, small_dir, "sensor_messages")
    routed = SP.stream_message_router(spark, small_dir)
    _same(routed, I.route(I.classify(msgs)))


def test_small_files_share_a_micro_batch(spark, small_dir, tmp_path, monkeypatch):
    folder, staged = _split(small_dir, str(tmp_path), "sensor_messages", '"partition", "offset"', parts=5)
    for i in range(5):
        _land(staged, folder, i)
    batches, drain = [], SP._drain
    monkeypatch.setattr(SP, "_drain", lambda query: (drain(query), batches.append(sum(p.numInputRows > 0 for p in query.recentProgress))))
    assert SP.stream_message_router(spark, str(tmp_path)).count() == read_table(spark, small_dir, "sensor_messages").count()
    assert batches == [1]
