"""Message ingestion against a brute-force Python reading of the same messages."""

from __future__ import annotations

import datetime as dt
import json
import math
import re

import pytest
from pyspark.sql import functions as F

from chillwatch.functions.messages import ISO_DATETIME, REQUIRED_KEYS
from chillwatch.operators import ingest as I
from chillwatch.plans import ingest as P
from chillwatch.schemas import SENSOR_MESSAGES
from chillwatch.sources.tables import read_table
from tests.compare import assert_same_rows, duck


def _is_number(x):
    return isinstance(x, (int, float)) and not isinstance(x, bool)


def _text(x):
    if x is None or isinstance(x, str):
        return x
    return json.dumps(x)


def _event_time(text):
    if not isinstance(text, str) or not re.match(ISO_DATETIME, text):
        return None
    try:
        return dt.datetime.fromisoformat(text.replace("Z", "+00:00")).replace(tzinfo=None)
    except ValueError:
        return None


def brute_force(value: str):
    """(error_kind, missing, decoded fields, load reason) of one message, by plain Python."""
    if value is None:
        return "malformed", [], None, None
    try:
        obj = json.loads(value)
    except ValueError:
        return "malformed", [], None, None
    if not isinstance(obj, dict):
        return "malformed", [], None, None
    missing = sorted(set(REQUIRED_KEYS) - set(obj))
    if missing:
        return "missing_fields", missing, None, None
    t = obj["temperature_c"]
    if not (_is_number(t) and not math.isnan(t) and -20 <= t <= 50):
        return "temperature_out_of_bounds", [], None, None
    strings = [_text(obj[k]) for k in ("container_id", "commodity", "origin", "destination")]
    numbers = [float(obj[k]) if _is_number(obj[k]) else None for k in ("temperature_c", "humidity_pct", "vibration_g")]
    ts_text = _text(obj["timestamp"])
    event = _event_time(ts_text)
    reason = None
    if ts_text is not None and event is None:
        reason = "bad_timestamp"
    elif any(s is not None and len(s) > lim for s, lim in zip(strings, (50, 50, 100, 100))):
        reason = "value_too_long"
    elif any(obj[k] is not None and not _is_number(obj[k]) for k in ("humidity_pct", "vibration_g")):
        reason = "bad_number"
    return None, [], strings + numbers + [ts_text, event], reason


@pytest.fixture(scope="module")
def expected(medium_dir):
    con = duck(medium_dir)
    rows = con.execute('SELECT "partition", "offset", value FROM sensor_messages').fetchall()
    return {(p, o): brute_force(v) for p, o, v in rows}


def test_validation_matches_brute_force(spark, medium_dir, expected):
    got = {(r.partition, r.offset): r for r in P.validate_messages(spark, medium_dir).collect()}
    assert len(got) == len(expected)
    for key, (kind, missing, _, _) in expected.items():
        r = got[key]
        assert (r.error_kind, list(r.missing_fields)) == (kind, missing), key
        assert r.is_valid == (kind is None)
        if kind == "missing_fields":
            assert r.error == "Missing mandatory fields: {" + ", ".join(f"'{k}'" for k in missing) + "}"
        if kind == "temperature_out_of_bounds":
            assert r.error.startswith("Temperature value out of bounds: ")


def test_decode_matches_brute_force(spark, medium_dir, expected):
    got = {(r.partition, r.offset): r for r in P.decode_messages(spark, medium_dir).collect()}
    want = {k: v[2] for k, v in expected.items() if v[0] is None}
    assert set(got) == set(want)
    for key, fields in want.items():
        r = got[key]
        values = [r.container_id, r.commodity, r.origin, r.destination, r.temperature_c, r.humidity_pct,
                  r.vibration_g, r.timestamp_text, r.event_timestamp]
        for a, b in zip(values, fields):
            assert a == b or (isinstance(a, float) and math.isnan(a) and math.isnan(b)), (key, values, fields)


def test_rejects_dead_letters_and_summary(spark, medium_dir, expected):
    rejects = {(r.partition, r.offset): r.reason for r in P.load_rejects(spark, medium_dir).collect()}
    assert rejects == {k: v[3] for k, v in expected.items() if v[0] is None and v[3]}
    dead = {(r.partition, r.offset): r.error_kind for r in P.dead_letters(spark, medium_dir).collect()}
    assert dead == {k: v[0] for k, v in expected.items() if v[0]}
    total = P.message_quality_summary(spark, medium_dir).agg(F.sum("messages")).first()[0]
    assert total == len(expected)


def test_batch_load_is_idempotent(spark, medium_dir, expected, tmp_path):
    loaded = P.batch_load_messages(spark, medium_dir)
    assert loaded.count() == sum(1 for v in expected.values() if v[0] is None and v[3] is None)
    assert loaded.select("ingested_at").distinct().count() == 1
    tables = [str(tmp_path / t) for t in ("raw", "dead", "rejects")]
    messages = read_table(spark, medium_dir, "sensor_messages")
    assert P.load_messages(messages, *tables) is True
    assert P.load_messages(messages, *tables) is False
    from chillwatch.sources import sinks
    dead = {(r.partition, r.offset): r.error_kind for r in sinks.read_loads(spark, tables[1]).collect()}
    assert dead == {k: v[0] for k, v in expected.items() if v[0]}
    rejects = {(r.partition, r.offset): r.reason for r in sinks.read_loads(spark, tables[2]).collect()}
    assert rejects == {k: v[3] for k, v in expected.items() if v[0] is None and v[3]}
    assert P.read_raw(spark, tables[0]).count() == loaded.count()


def test_redeliveries_match_sql(spark, medium_dir):
    sql = ('SELECT value, count(*) AS copies, min(published_at) AS first_published_at, '
           'max(published_at) AS last_published_at FROM sensor_messages GROUP BY value HAVING count(*) >= 2')
    assert_same_rows(P.message_redeliveries(spark, medium_dir), duck(medium_dir), sql)


def test_encode_then_decode_round_trips(spark, medium_dir):
    raw = read_table(spark, medium_dir, "raw_readings")
    encoded = I.encode(raw)
    assert encoded.count() == raw.count()
    messages = encoded.select(F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"),
                              F.lit(None).cast("timestamp_ntz").alias("published_at"), "value")
    parsed = I.with_parsed(messages).select(F.size("_keys").alias("n")).distinct().collect()
    assert [r.n for r in parsed] == [8]
    back = I.classify(messages).select("container_id", "commodity", "origin", "destination", "temperature_c",
                                       "humidity_pct", "vibration_g", "event_timestamp")
    def norm(df):
        return df.select(*[F.when(F.isnan(c), None).otherwise(F.col(c)).alias(c) if c in
                           ("temperature_c", "humidity_pct", "vibration_g") else F.col(c) for c in df.columns])
    diff = norm(raw.drop("ingested_at")).exceptAll(norm(back))
    assert diff.count() == 0


def test_odd_messages(spark):
    # Made-up messages covering each validation and load branch.
    good = {"container_id": "AB1", "commodity": "Mango", "origin": "X", "destination": "Y",
            "temperature_c": 50, "humidity_pct": 150.5, "vibration_g": 1, "timestamp": "2026-03-04T10:15:00.5+00:00"}
    cases = {
        1: json.dumps(good),
        2: json.dumps({**good, "temperature_c": -20.01}),
        3: json.dumps({k: v for k, v in good.items() if k not in ("origin", "humidity_pct")} | {"temperature_c": 99}),
        4: json.dumps({**good, "humidity_pct": None, "extra": 1}),
        5: json.dumps({**good, "timestamp": "yesterday, roughly"}),
        6: json.dumps({**good, "container_id": "Z" * 51}),
        7: json.dumps({**good, "vibration_g": "1.5"}),
        8: json.dumps(good)[:40],
        9: json.dumps({**good, "temperature_c": float("nan")}),
        10: json.dumps({**good, "humidity_pct": float("nan")}),
        11: "[1, 2]",
    }
    df = spark.createDataFrame([(0, k, dt.datetime(2026, 3, 4), v) for k, v in cases.items()], SENSOR_MESSAGES)
    out = {r.offset: r for r in I.classify(df).collect()}
    assert out[1].outcome == "loaded" and out[1].event_timestamp == dt.datetime(2026, 3, 4, 10, 15, 0, 500000)
    assert out[2].outcome == "temperature_out_of_bounds"
    assert out[3].outcome == "missing_fields" and out[3].error == "Missing mandatory fields: {'humidity_pct', 'origin'}"
    assert out[4].outcome == "loaded" and out[4].humidity_pct is None
    assert out[5].outcome == "bad_timestamp"
    assert out[6].outcome == "value_too_long"
    assert out[7].outcome == "bad_number"
    assert out[8].outcome == "malformed" and out[11].outcome == "malformed"
    assert out[9].outcome == "temperature_out_of_bounds"
    assert out[10].outcome == "loaded" and math.isnan(out[10].humidity_pct)
    routed = {r.offset: r for r in I.route(I.classify(df)).collect()}
    assert routed[1].sink == "telemetry" and routed[1].payload == cases[1]
    letter = json.loads(routed[8].payload)
    assert set(letter) == {"corrupted_event", "error"} and letter["corrupted_event"] == cases[8]


def test_loads_are_registered_in_the_catalog(spark, small_dir, tmp_path):
    messages = read_table(spark, small_dir, "sensor_messages")
    tables = [str(tmp_path / t) for t in ("raw", "dead", "rejects")]
    P.load_messages(messages, *tables, raw_table_name="loaded_readings_test")
    by_name = spark.sql("SELECT * FROM loaded_readings_test")
    assert by_name.count() == P.read_raw(spark, tables[0]).count() > 0
    assert P.load_messages(messages, *tables, raw_table_name="loaded_readings_test") is False
    assert spark.table("loaded_readings_test").count() == by_name.count()
    spark.sql("DROP TABLE loaded_readings_test")


def test_only_whole_json_texts_are_messages(spark):
    """Against Python's own reader; the texts are made up, each broken in another way."""
    good = '{"container_id": "a", "commodity": null, "temperature_c": 1}'
    texts = [good, f" {good}\n", f"{good} x", f"{good}] x", f"{good}]", f"{good}],[1", f'{good},"end"]', f"{good},{good}", f"{good},1]", f"{good}}}",
             f"[{good}]", good[:-1], good[1:], "", " ", "null", "1", "]", "],[", "{}", '{"a": NaN}', '{"a": "]"}', '{"a": [1, {"b": "],["}]}']

    def is_object(text):
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    rows = spark.createDataFrame([(0, i, None, text) for i, text in enumerate([*texts, None])], SENSOR_MESSAGES)
    found = {r.offset: r.error_kind != "malformed" for r in I.validate(rows).collect()}
    assert found == dict(enumerate([*map(is_object, texts), False]))


def test_missing_keys_are_worked_out_once(spark, small_dir):
    found = I.validate(read_table(spark, small_dir, "sensor_messages"))
    assert found._jdf.queryExecution().optimizedPlan().toString().count("array_except(") == 1
