"""Jobs that follow the feed: the reroute board, the alert outbox and upkeep of the raw table."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from chillwatch.operators import ingest as I
from chillwatch.operators import summary as S
from chillwatch.operators import transit as T
from chillwatch.plans import alerts as plans
from chillwatch.plans import summary as summary_plans
from chillwatch.sources import sinks
from chillwatch.sources.messages import stored_messages
from chillwatch.sources.tables import read_inputs, read_stream, read_table
from chillwatch.streaming import jobs as J
from chillwatch.streaming import outbox
from tests.compare import normalise
from tests.test_streaming import _land, _split


def test_board_follows_messages_in_any_order_and_across_restarts(spark, small_dir, tmp_path):
    d = str(tmp_path)
    folder, staged = _split(small_dir, d, "sensor_messages", 'hash("partition", "offset")', parts=4)
    prices, routes = read_inputs(spark, small_dir, "market_prices", "route_distances")

    def run():
        J.start_reroute_board(stored_messages(spark, d, 1), prices, routes, f"{d}/raw", f"{d}/dead", f"{d}/rejects",
                                      f"{d}/board", f"{d}/ckpt", compact_every=2).awaitTermination()

    _land(staged, folder, 3)
    _land(staged, folder, 1)
    run()
    _land(staged, folder, 0)
    # A stop between two writes: the raw rows of the batch are there, its options aren't.
    write = sinks.write_load
    with pytest.MonkeyPatch.context() as broken, pytest.raises(Exception, match="stopped"):
        def stop(df, table, load_id):
            if table.endswith("/board"):
                raise RuntimeError("stopped")
            write(df, table, load_id)
        broken.setattr(sinks, "write_load", stop)
        run()
    _land(staged, folder, 2)
    run()
    loaded = I.loadable_readings(I.classify(read_table(spark, small_dir, "sensor_messages")))
    assert J.read_raw(spark, f"{d}/raw").count() == loaded.count()
    assert sinks.read_loads(spark, f"{d}/dead").count() > 0
    want = T.reroute_recommendations(T.reading_best_options(T.transit_arbitrage(loaded, prices, routes), prices, routes))
    assert normalise(J.read_board(spark, f"{d}/board").collect()) == normalise(want.collect())


@pytest.fixture(scope="module")
def daily(spark, tmp_path_factory):
    """Clean readings loaded on six days in mixed order, then a day with a null; with what single alert runs send."""
    from tests.conftest import data_root
    d = str(tmp_path_factory.mktemp("daily"))
    source = os.path.join(data_root(), "sf0.001")
    raw, prices, routes = read_inputs(spark, source, "raw_readings", "market_prices", "route_distances")
    clean = raw.dropna(subset=["container_id", "commodity", "temperature_c", "humidity_pct", "event_timestamp"])
    day = F.pmod(F.xxhash64("container_id"), F.lit(3)) * 2  # no readings and no digest on three of the days
    on = lambda df, n: df.withColumn("ingested_at", F.lit("2026-06-01").cast("timestamp_ntz") + F.make_dt_interval(n))
    rows = on(clean, day).unionByName(on(clean.limit(50), F.lit(5)))
    rows = rows.unionByName(on(clean.limit(1), F.lit(7)).withColumn("humidity_pct", F.lit(None).cast("double"))).unionByName(on(clean.limit(9), F.lit(8)))
    rows.orderBy(F.rand(1)).repartition(3).write.parquet(f"{d}/raw_readings.parquet")
    stored, want = read_table(spark, d, "raw_readings"), []
    for n in (0, 2, 4, 5, 7, 8):
        upto = stored.where(F.col("ingested_at") <= F.lit(f"2026-06-0{n + 1}").cast("timestamp_ntz"))
        want += [(f"2026-06-0{n + 1}", *r) for r in plans.run_alerts(upto, prices, routes, f"{d}/single/outbox", f"{d}/single/state").collect()]
    return d, prices, routes, want


def sent(spark, folder):
    return sorted((str(r[0]), *r[1:]) for r in outbox.read_outbox(spark, folder).collect())


def test_outbox_equals_single_runs_after_each_day(spark, daily):
    d, prices, routes, want = daily
    outbox.start_filing(read_stream(spark, d, "raw_readings", 1), f"{d}/days", f"{d}/ckpt").awaitTermination()
    outbox.send_due_digests(spark, f"{d}/days", prices, routes, f"{d}/o1", f"{d}/s1")
    assert sent(spark, f"{d}/o1") == want and 1 < len(want) < 5
    assert outbox.read_state(spark, f"{d}/s1").closed
    assert outbox.send_due_digests(spark, f"{d}/days", prices, routes, f"{d}/o1", f"{d}/s1") == 0


def test_outbox_survives_a_stop_before_its_state_is_written(spark, daily, monkeypatch):
    d, prices, routes, want = daily
    if not os.path.exists(f"{d}/days"):
        outbox.start_filing(read_stream(spark, d, "raw_readings", 1), f"{d}/days", f"{d}/ckpt").awaitTermination()
    send = lambda before=None: outbox.send_due_digests(spark, f"{d}/days", prices, routes, f"{d}/o2", f"{d}/s2", before)
    send(dt.date(2026, 6, 2))
    with monkeypatch.context() as broken, pytest.raises(RuntimeError):
        broken.setattr(outbox, "_write_state", lambda *a: (_ for _ in ()).throw(RuntimeError()))
        send(dt.date(2026, 6, 4))
    send()
    assert sent(spark, f"{d}/o2") == want


def test_raw_table_is_compacted_into_few_files(spark, small_dir, scratch):
    raw = read_table(spark, small_dir, "raw_readings").limit(3000).checkpoint()
    for n in range(12):
        part = raw.where(F.pmod(F.xxhash64("event_timestamp"), F.lit(10)) == n % 10)  # the first two loads come twice
        sinks.write_load(part.withColumn("ingested_at", F.col("ingested_at") + F.make_dt_interval(F.lit(n // 10))), f"{scratch}/raw", f"{n:02d}")
        if n == 6:
            assert J.compact_raw(spark, f"{scratch}/raw") == 7
    want = normalise(S.fold_repeats(raw).collect())
    assert normalise(J.read_readings(spark, f"{scratch}/raw").collect()) == want
    for _ in range(2):
        assert J.compact_raw(spark, f"{scratch}/raw") == 12
        assert normalise(J.read_readings(spark, f"{scratch}/raw").collect()) == want
        newest = sorted(os.listdir(f"{scratch}/raw_compacted/rows"))[-1]
        assert len(glob.glob(f"{scratch}/raw_compacted/rows/{newest}/*.parquet")) == 1
    assert J.read_raw(spark, f"{scratch}/raw").count() > len(want)  # the loads themselves stay


def test_compacted_rows_stand_for_all_rows(spark, medium_dir):
    raw = read_table(spark, medium_dir, "raw_readings")
    found = summary_plans.compact_raw_table(spark, medium_dir)
    columns = T.READING_COLUMNS
    assert found.count() == found.select(*columns).distinct().count() == raw.select(*columns).distinct().count()
    assert found.select(*columns).exceptAll(raw.select(*columns)).count() == 0
    assert found.agg(F.min("ingested_at")).first() == raw.agg(F.min("ingested_at")).first()
