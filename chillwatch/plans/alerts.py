"""Alert jobs: actionable alerts, their digest, change detection and scheduled runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from chillwatch.operators import alerts as A
from chillwatch.operators import transit as T
from chillwatch.plans import quality as QP
from chillwatch.session import new_work_dir, work_root
from chillwatch.sources import sinks
from chillwatch.sources.tables import read_table

OUTBOX_SCHEMA = StructType([
    StructField("subject", StringType()), StructField("body", StringType()),
    StructField("alerts", LongType()), StructField("urgent", LongType()),
    StructField("signature", StringType()),
])


def _inputs(spark: SparkSession, data_dir: str):
    return (read_table(spark, data_dir, "raw_readings"), read_table(spark, data_dir, "market_prices"),
            read_table(spark, data_dir, "route_distances"))


def _actionable(raw: DataFrame, prices: DataFrame, routes: DataFrame) -> DataFrame:
    transit = T.transit_arbitrage(raw, prices, routes)
    return A.actionable_alerts(T.reroute_recommendations(T.reading_best_options(transit, prices, routes)))


def actionable_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _actionable(*_inputs(spark, data_dir))


def alert_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    # The alert set (at most one row per container) is written once, so numbering it
    # (which samples its input, then sorts it) does not run the transit models twice.
    work_root(spark)
    return A.prioritise(actionable_alerts(spark, data_dir).checkpoint())


def alert_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.alert_blocks(alert_priority(spark, data_dir))


def alert_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.alert_counts(actionable_alerts(spark, data_dir))


def alert_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.fingerprint(actionable_alerts(spark, data_dir))


def alert_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.digest(alert_priority(spark, data_dir))


def alert_change_detection(spark: SparkSession, data_dir: str, previous: str | None = None,
                           send_ok: bool = True) -> DataFrame:
    return A.change_decision(alert_fingerprint(spark, data_dir), previous, send_ok)


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actionable alerts if every transit check passes, else no rows."""
    raw, prices, routes = _inputs(spark, data_dir)
    build = QP.build_transit(raw, prices, routes)
    alerts = A.actionable_alerts(build.models["reroute_recommendations"])
    return QP.gated(alerts, build)


# ------------------------------------------------------------------ alert runs

def read_state(spark: SparkSession, state_table: str) -> str | None:
    """The signature stored by the last successful run; None when missing or unreadable."""
    try:
        if not sinks.exists(spark, state_table):
            return None
        latest = (spark.read.parquet(state_table).orderBy(F.col("version").desc()).select("signature").first())
        return None if latest is None else latest["signature"]
    except Exception:  # an unreadable state counts as missing, so the alerts are sent again
        return None


def write_state(spark: SparkSession, state_table: str, signature: str) -> None:
    """Store a new state version (older versions are kept as history)."""
    import time
    version = time.time_ns()
    row = spark.createDataFrame([(version, signature)], "version long, signature string")
    row.write.mode("append").parquet(state_table)


def run_alerts(raw: DataFrame, prices: DataFrame, routes: DataFrame, outbox_table: str, state_table: str,
               title: str = A.DEFAULT_TITLE, send_ok: bool = True) -> DataFrame:
    """One scheduled alert run. Returns the outbox rows it wrote (zero or one).

    1. Build the transit models and run their seven checks; stop on a failure.
    2. Materialise the alert set once, so the signature and the digest
       describe the same rows.
    3. Compare its signature with the stored one; when it changed, append the
       digest to the outbox, and only then store the new signature.
    """
    spark = raw.sparkSession
    nothing = spark.createDataFrame([], OUTBOX_SCHEMA)
    build = QP.build_transit(raw, prices, routes)
    if not build.passed():
        return nothing
    work_root(spark)
    alerts = A.actionable_alerts(build.models["reroute_recommendations"]).checkpoint()
    fp = A.fingerprint(alerts).first()
    previous = read_state(spark, state_table)
    decision = A.change_decision(spark.createDataFrame([(fp["alerts"], fp["signature"])],
                                                       "alerts long, signature string"), previous, send_ok).first()
    if not decision["attempted"]:
        if fp["alerts"] == 0:
            write_state(spark, state_table, "")
        return nothing
    if decision["sent"]:
        message = A.digest(A.prioritise(alerts), title).withColumn("signature", F.lit(fp["signature"]))
        # One partition per send, so a set sent again later (after an empty run re-armed it) is appended.
        import time
        path = f"{outbox_table.rstrip('/')}/sent_at_ns={time.time_ns()}"
        message.select(*[c for c in OUTBOX_SCHEMA.names if c != "signature"]).write.parquet(path)
        write_state(spark, state_table, decision["state_after"])
        return spark.read.parquet(path).withColumn("signature", F.lit(fp["signature"])).select(*OUTBOX_SCHEMA.names)
    return nothing


def alert_digest_run(spark: SparkSession, data_dir: str, outbox_table: str | None = None,
                     state_table: str | None = None) -> DataFrame:
    """One scheduled run: the outbox rows it writes.

    Give the same two folders to every run, so that an unchanged alert set is
    sent once; without them the run starts from a fresh state.
    """
    if outbox_table is None or state_table is None:
        work = new_work_dir(spark, "alert-run")
        outbox_table, state_table = outbox_table or f"{work}/outbox", state_table or f"{work}/state"
    return run_alerts(*_inputs(spark, data_dir), outbox_table, state_table)


def alert_run_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the logged alert runs over the data each run saw."""
    raw, prices, routes = _inputs(spark, data_dir)
    return A.replay_runs(raw, prices, routes, read_table(spark, data_dir, "alert_runs"))
