"""The streaming jobs. Each ``start_*`` function starts a query and returns it.

``trigger`` is passed to ``DataStreamWriter.trigger`` (for example
``{"processingTime": "30 seconds"}`` for a service, or
``{"availableNow": True}`` to drain what is there and stop).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chillwatch.operators import ingest as I
from chillwatch.operators import rate as R
from chillwatch.operators import summary as S
from chillwatch.operators import transit as T
from chillwatch.schemas import RAW_COLUMNS, RAW_READINGS
from chillwatch.session import session_conf
from chillwatch.sources import sinks
from chillwatch.sources.tables import spread

SUMMARY_KEYS = ("container_id", "commodity")
SUMMARY_VALUES = ("last_telemetry_at", "avg_temp_c", "avg_humidity_pct")


def _batch_id(name: str, feed: str, batch_id: int) -> str:
    return f"{name}-{feed}-{batch_id:012d}"


def _start(writer, checkpoint: str, trigger: dict | None, name: str) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint).queryName(name)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def start_ingest(messages: DataFrame, raw_table: str, dead_letter_table: str, reject_table: str,
                 checkpoint: str, trigger: dict | None = None, name: str = "ingest",
                 raw_table_name: str | None = None,
                 then: Callable[[DataFrame, str], None] | None = None) -> StreamingQuery:
    """Validate, decode and load messages continuously.

    Per micro-batch: dead letters, load rejects and loaded raw rows (stamped
    with the batch's load time) are written to partition ``<name>-<feed>-<batch>``
    of their tables. The raw partition goes last; a replayed batch rewrites
    the same partitions, so each message is loaded at most once. With
    ``raw_table_name`` the raw table is created in the catalog if absent and
    every batch's partition is registered there. ``then`` gets the loaded rows
    and the load id of each batch before the batch counts as done, so a batch
    that is replayed calls it again.
    """
    feed = sinks.feed_id(messages.sparkSession, checkpoint)

    def load(batch: DataFrame, batch_id: int) -> None:
        load_id = _batch_id(name, feed, batch_id)
        classified = I.classify(spread(batch)).persist()
        try:
            sinks.write_load(I.dead_letters(classified), dead_letter_table, load_id)
            sinks.write_load(I.load_rejects(classified), reject_table, load_id)
            sinks.write_load(I.loadable_readings(classified), raw_table, load_id)
        finally:
            classified.unpersist()
        if raw_table_name:
            spark = batch.sparkSession
            sinks.register_table(spark, raw_table_name, raw_table, RAW_READINGS)
            sinks.add_load(spark, raw_table_name, load_id)
        if then:
            then(batch.sparkSession.read.parquet(sinks.load_partition(raw_table, load_id)), load_id)

    return _start(messages.writeStream.foreachBatch(load), checkpoint, trigger, name)


def start_reroute_board(messages: DataFrame, prices: DataFrame, routes: DataFrame, raw_table: str, dead_letter_table: str,
                        reject_table: str, board_table: str, checkpoint: str, trigger: dict | None = None,
                        name: str = "reroute-board", compact_every: int = 50) -> StreamingQuery:
    """Load messages as :func:`start_ingest` does, and keep each container's reroute recommendation current.

    Each batch adds the best option of every container that it has readings
    of; :func:`read_board` takes the best of all. The best of bests doesn't
    depend on order, batches or repeats, so late messages and restarts need no
    care. Every ``compact_every`` batches the options are folded into one row
    per container.
    """
    batches = 0

    def update(readings: DataFrame, load_id: str) -> None:
        nonlocal batches
        transit = T.transit_arbitrage(readings.select(*RAW_COLUMNS), prices, routes)
        sinks.write_load(T.best_option(T.reading_best_options(transit, prices, routes)), board_table, load_id)
        batches += 1
        if batches % compact_every == 0:
            sinks.compact(readings.sparkSession, board_table, T.best_option)

    return start_ingest(messages, raw_table, dead_letter_table, reject_table, checkpoint, trigger, name, then=update)


def read_board(spark: SparkSession, board_table: str) -> DataFrame:
    """The current board: one recommendation per container."""
    return T.reroute_recommendations(sinks.read_compacted(spark, board_table))


def start_router(messages: DataFrame, telemetry_table: str, dead_letter_table: str, checkpoint: str,
                 trigger: dict | None = None, name: str = "router") -> StreamingQuery:
    """Send each message to the telemetry sink unchanged, or wrapped with its error to dead letters."""
    feed = sinks.feed_id(messages.sparkSession, checkpoint)

    def route(batch: DataFrame, batch_id: int) -> None:
        load_id = _batch_id(name, feed, batch_id)
        routed = I.route(I.classify(spread(batch))).persist()
        try:
            for sink, table in (("telemetry", telemetry_table), ("dead_letter", dead_letter_table)):
                sinks.write_load(routed.where(F.col("sink") == sink)
                                 .select("partition", "offset", F.col("payload").alias("value")), table, load_id)
        finally:
            routed.unpersist()

    return _start(messages.writeStream.foreachBatch(route), checkpoint, trigger, name)


def start_container_summary(raw: DataFrame, summary_table: str, checkpoint: str,
                            trigger: dict | None = None, name: str = "container-summary",
                            state_partitions: int | None = None) -> StreamingQuery:
    """Keep the per-container summary current.

    A streaming aggregate (running maximum, exact decimal sums and counts,
    kept in the state store) emits only the groups a batch changed; they are
    upserted by appending them to partition ``<name>-<feed>-<batch>`` of the summary
    table, and :func:`read_summary` resolves each group to its newest row.
    No watermark: late readings still update their group and groups never
    expire; state grows with the number of groups, not with the readings.

    ``state_partitions`` fixes the number of state-store partitions when the
    query first starts (a restart keeps the number recorded in its
    checkpoint); by default it is ``spark.sql.shuffle.partitions``.
    """
    summary, feed = S.container_summary(raw), sinks.feed_id(raw.sparkSession, checkpoint)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        sinks.write_load(batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")), summary_table,
                         _batch_id(name, feed, batch_id))

    writer = summary.writeStream.outputMode("update").foreachBatch(upsert)
    if state_partitions is None:
        return _start(writer, checkpoint, trigger, name)
    with session_conf(raw.sparkSession, {"spark.sql.shuffle.partitions": str(state_partitions)}):
        return _start(writer, checkpoint, trigger, name)


def _snapshots(summary_table: str) -> str:
    return f"{summary_table.rstrip('/')}_snapshots"


def _resolve(spark: SparkSession, summary_table: str, upto: str | None = None) -> DataFrame:
    """Newest row per group from the newest snapshot plus the change partitions after it (up to ``upto``)."""
    changes = sinks.read_loads(spark, summary_table).select(*SUMMARY_KEYS, *SUMMARY_VALUES, "load_id")
    snaps = [v for v in sinks.committed_values(spark, _snapshots(summary_table), "upto") if upto is None or v <= upto]
    if upto is not None:
        changes = changes.where(F.col("load_id") <= F.lit(upto))
    if snaps:
        base = (spark.read.parquet(f"{_snapshots(summary_table)}/upto={snaps[-1]}")
                .select(*SUMMARY_KEYS, *SUMMARY_VALUES, F.lit("").alias("load_id")))
        changes = changes.where(F.col("load_id") > F.lit(snaps[-1])).unionByName(base)
    latest = changes.groupBy(*SUMMARY_KEYS).agg(F.max_by(F.struct(*SUMMARY_VALUES), "load_id").alias("_v"))
    return latest.select(*SUMMARY_KEYS, *[F.col(f"_v.{c}").alias(c) for c in SUMMARY_VALUES])


def read_summary(spark: SparkSession, summary_table: str) -> DataFrame:
    """The current summary: for each group the row of its latest batch.

    Starts from the newest snapshot (see :func:`compact_summary`) and reads
    only the change partitions written after it (partition pruning on the
    load id).
    """
    return _resolve(spark, summary_table)


def compact_summary(spark: SparkSession, summary_table: str) -> str | None:
    """Write the summary as of the newest committed batch as a snapshot.

    Later reads start from it and skip every change partition before it, so
    reading stays proportional to the groups plus recent changes. Safe while
    the stream runs: change rows written after the snapshot's mark always win
    over snapshot rows. Returns the load id the snapshot is complete up to.
    """
    loads = sinks.committed_values(spark, summary_table, "load_id")
    if not loads:
        return None
    upto = loads[-1]
    _resolve(spark, summary_table, upto).write.mode("overwrite").parquet(f"{_snapshots(summary_table)}/upto={upto}")
    return upto


def start_arbitrage_alerts(raw: DataFrame, prices: DataFrame, out: str, checkpoint: str,
                           trigger: dict | None = None, name: str = "arbitrage-alerts") -> StreamingQuery:
    """Evaluate rate-family arbitrage alerts per reading as readings arrive (stateless)."""
    alerts = R.arbitrage_alerts(R.rate_arbitrage(R.spoilage_risk(R.clean_telemetry(raw)), prices))
    return _start(alerts.writeStream.format("parquet").option("path", out).outputMode("append"),
                  checkpoint, trigger, name)


def start_transit_arbitrage(raw: DataFrame, prices: DataFrame, routes: DataFrame, out: str, checkpoint: str,
                            trigger: dict | None = None, name: str = "transit-arbitrage") -> StreamingQuery:
    """Price, route and score readings as they arrive, against static price and route tables."""
    scored = T.transit_arbitrage(raw, prices, routes)
    return _start(scored.writeStream.format("parquet").option("path", out).outputMode("append"),
                  checkpoint, trigger, name)


def compact_raw(spark: SparkSession, raw_table: str) -> int:
    """Fold all loads of a raw table into few files with one row per reading (see :func:`read_readings`)."""
    return sinks.compact(spark, raw_table, lambda rows: S.fold_repeats(rows.select(*RAW_COLUMNS)))


def read_readings(spark: SparkSession, raw_table: str) -> DataFrame:
    """Each reading of a raw table once, from the newest compacted files and the loads since."""
    return S.fold_repeats(sinks.read_compacted(spark, raw_table).select(*RAW_COLUMNS))


def read_raw(spark: SparkSession, raw_table: str) -> DataFrame:
    return sinks.read_loads(spark, raw_table).select(*RAW_COLUMNS)
