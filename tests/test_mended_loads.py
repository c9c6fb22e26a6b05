"""Loads that overlap or come from several feeds, alert text, and messages as Python's JSON reader takes them."""

from __future__ import annotations

import json
import math

from pyspark.sql import functions as F

from chillwatch.functions.text import plain_double
from chillwatch.operators import ingest as I
from chillwatch.operators import rate as R
from chillwatch.plans import ingest
from chillwatch.sources.messages import stored_messages
from chillwatch.streaming import jobs as J


def test_larger_overlapping_backfill_adds_only_new_messages(spark, small_dir, scratch):
    messages = spark.read.parquet(f"{small_dir}/sensor_messages.parquet")
    half = messages.where(F.col("offset") < messages.agg(F.median("offset")).first()[0])
    tables = [f"{scratch}/{t}" for t in ("raw", "dead", "rejects")]
    assert ingest.load_messages(half, *tables)
    assert ingest.load_messages(messages, *tables)
    want = I.loadable_readings(I.classify(messages)).count()
    assert ingest.read_raw(spark, tables[0]).count() == want


def test_a_second_checkpoint_keeps_what_the_first_loaded(spark, small_dir, scratch):
    counts = []
    for feed in ("a", "b"):
        query = J.start_ingest(stored_messages(spark, small_dir, 1), f"{scratch}/raw", f"{scratch}/dead",
                               f"{scratch}/rejects", f"{scratch}/checkpoint-{feed}")
        query.awaitTermination()
        counts.append(J.read_raw(spark, f"{scratch}/raw").count())
    assert counts[1] == 2 * counts[0] > 0


def test_alert_message(spark):
    row = spark.range(1).select(R.alert_message(F.lit("QZXU1"), F.lit("0.11").cast("decimal(10,2)")).alias("m")).first()
    assert row.m == ("[ARBITRAGE ALERT] Container QZXU1 is degrading! Rerouting to secondary market secures financial "
                     "gain of $0.11/kg.")


def test_doubles_print_exactly(spark):
    values = [1.5e-20, 0.00012345678901234567, 1e21, -2.5e-7, 12345678.0, 1.25e10, 123456789.125, 13.0, 5e-324]
    rows = spark.createDataFrame([(v,) for v in values], "v double").select("v", plain_double(F.col("v")).alias("t")).collect()
    for v, text in rows:
        assert float(text) == v and "E" not in text and "." in text
    assert rows[0].t == "0." + "0" * 19 + "15" and rows[2].t == "1" + "0" * 21 + ".0"


def test_messages_are_read_as_python_reads_them(spark):
    # Made-up messages, some deliberately broken.
    base = ('"container_id": "A", "commodity": "Mango", "origin": "x", "destination": "y", "humidity_pct": 1, '
            '"vibration_g": 2, "timestamp": "2026-03-02T00:00:00+00:00"')
    values = ['{%s, "temperature_c": 4, "more": [NaN, NaN]}', '{%s, "temperature_c": 4, "n": NaN, "t": "a: NaN, b"}',
              '{%s, "temperature_c": 4} x', '{%s, "temperature_c": 99, "temperature_c": 4}', '{%s, "temperature_c": NaN}',
              '{%s, "temperature_c": 4}, 5', '[1]', '{%s, "temperature_c": 4', '{%s, "temperature_c": -Infinity}', '  {%s, "temperature_c": 4}  ']
    rows = [(0, i, v.replace("%s", base)) for i, v in enumerate(values)] + [(0, 99, None)]
    got = {r["offset"]: r for r in I.validate(spark.createDataFrame(rows, "partition int, offset long, value string")).collect()}
    for _, i, value in rows:
        try:
            read = json.loads(value)
            t = read["temperature_c"] if isinstance(read, dict) else None
            valid = t is not None and not math.isnan(t) and -20 <= t <= 50
        except (TypeError, ValueError):
            valid = False
        assert got[i]["is_valid"] == valid, value
    routed = I.route(I.classify(spark.createDataFrame(rows[-1:], "partition int, offset long, value string"))).first()
    assert set(json.loads(routed["payload"])) == {"corrupted_event", "error"}
