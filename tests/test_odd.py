"""The odd table set (nulls, repeated rows, repeated keys): every exact job against its SQL statement,
message handling against the brute-force reading, and the run-log replay against a per-run recomputation."""

from __future__ import annotations

import os

import pytest

from chillwatch import sql_statements
from chillwatch.plans import alerts, ingest, quality, rate, summary, transit
from tests.compare import assert_same_rows, duck
from tests.conftest import data_root
from tests.test_alerts import _brute_force_replay
from tests.test_ingest import brute_force

MODULES = (transit, rate, quality, summary, ingest, alerts)


def _job(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


@pytest.fixture(scope="module")
def odd_dir():
    return os.path.join(data_root(), "odd")


@pytest.mark.parametrize("name", sql_statements.available())
def test_odd_matches_sql(spark, odd_dir, name):
    assert_same_rows(_job(name)(spark, odd_dir), duck(odd_dir), sql_statements.statement(name))


def test_odd_messages(spark, odd_dir):
    rows = duck(odd_dir).execute('SELECT "partition", "offset", value FROM sensor_messages').fetchall()
    want = {(p, o): brute_force(v) for p, o, v in rows}
    got = {(r.partition, r.offset): r for r in ingest.validate_messages(spark, odd_dir).collect()}
    assert {k: r.error_kind for k, r in got.items()} == {k: v[0] for k, v in want.items()}
    rejects = {(r.partition, r.offset): r.reason for r in ingest.load_rejects(spark, odd_dir).collect()}
    assert rejects == {k: v[3] for k, v in want.items() if v[0] is None and v[3]}


def test_odd_replay(spark, odd_dir):
    got = {r.run_id: (r.gate_passed, r.alerts, r.urgent, r.changed, r.sent)
           for r in alerts.alert_run_replay(spark, odd_dir).collect()}
    assert got == _brute_force_replay(odd_dir)
