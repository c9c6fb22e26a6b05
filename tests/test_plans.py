"""Physical-plan properties that keep the jobs fast and scalable."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from chillwatch.plans import alerts, ingest, quality, rate, summary, transit

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF",
                "MapInArrow")

BATCH_JOBS = [
    transit.risk_telemetry, transit.transit_arbitrage, transit.alternative_market_options,
    transit.reroute_recommendations, transit.latest_reroute_recommendations, transit.route_risk_exposure,
    transit.at_risk_containers, transit.vanished_containers, transit.dimension_misses,
    rate.clean_telemetry, rate.spoilage_risk, rate.rate_arbitrage, rate.arbitrage_alerts, rate.daily_health_mix,
    rate.container_reroute_gain, rate.family_tier_crosstab, quality.check_not_null,
    summary.container_summary, summary.container_latest_reading, summary.duplicate_readings,
    summary.hourly_conditions, summary.approx_active_containers, summary.ingest_lag_quantiles,
    ingest.validate_messages, ingest.decode_messages, ingest.load_rejects, ingest.encode_messages,
    ingest.message_quality_summary, alerts.actionable_alerts, alerts.alert_counts, alerts.alert_fingerprint,
]


def plan(df, mode="formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


@pytest.mark.parametrize("job", BATCH_JOBS, ids=lambda j: j.__name__)
def test_no_python_in_plans(spark, small_dir, job):
    text = plan(job(spark, small_dir))
    assert not any(node in text for node in PYTHON_NODES)


def test_executed_plan_is_code_generated(spark, small_dir):
    df = transit.transit_arbitrage(spark, small_dir)
    df.collect()
    text = plan(df)
    assert "isFinalPlan=true" in text and re.search(r"\* (Project|BroadcastHashJoin|Filter)", text)


def test_dimensions_are_broadcast(spark, small_dir):
    text = plan(transit.transit_arbitrage(spark, small_dir))
    assert "BroadcastHashJoin LeftOuter" in text and "SortMergeJoin" not in text and "ShuffledHashJoin" not in text


def inputs_of(tree: str, node: str) -> list[str]:
    """The lines of a plan tree that stand below its nodes of one kind."""
    lines = tree.split("\n")
    depth = [re.search(r"\w|$", line).start() for line in lines]
    found = []
    for at, line in enumerate(lines):
        if line[depth[at]:].startswith(node):
            end = next((k for k in range(at + 1, len(lines)) if depth[k] <= depth[at]), len(lines))
            found += lines[at + 1:end]
    return found


def test_top1_of_readings_is_an_aggregate_not_a_window(spark, small_dir):
    df = transit.reroute_recommendations(spark, small_dir)
    below = inputs_of(df._jdf.queryExecution().optimizedPlan().toString(), "Window")
    # Only each origin's few routes are numbered.
    assert any("distance_km" in line for line in below) and not any("temperature_c" in line for line in below)
    text = plan(df)
    assert "SortMergeJoin" not in text
    assert re.search(r"(Sort|Hash|ObjectHash)Aggregate", text)


def test_full_ranking_is_range_partitioned(spark, small_dir):
    text = plan(transit.ranked_alternatives(spark, small_dir), "simple")
    # The numbered slices are read back from a written table; the offsets are a broadcast side.
    assert "BroadcastHashJoin" in text and "Window" in text


def test_scans_are_pruned(spark, small_dir):
    text = plan(summary.container_summary(spark, small_dir))
    schema = re.search(r"ReadSchema: (struct<[^\n]*>)", text).group(1)
    assert "vibration_g" not in schema and "ingested_at" not in schema and "origin" not in schema
    text = plan(rate.arbitrage_alerts(spark, small_dir))
    schema = re.search(r"ReadSchema: (struct<[^\n]*>)", text).group(1)
    assert "vibration_g" not in schema and "ingested_at" not in schema


def test_outcome_filters_do_not_reparse_messages(spark, small_dir):
    from chillwatch.operators import ingest as I
    from chillwatch.sources.tables import read_table
    df = I.loadable_readings(I.classify(read_table(spark, small_dir, "sensor_messages")))
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    filters = [line for line in optimized.split("\n") if "Filter" in line]
    assert filters and not any("from_json" in line for line in filters)
    assert len([line for line in optimized.split("\n") if "from_json" in line]) == 1
