"""Streaming jobs run over the stored tables of a folder until the stream is drained.

Each job streams its input from the first row with ``availableNow``, in
micro-batches of up to ``BATCH_BYTES`` of files, writes its sink under a fresh folder below the
session's checkpoint folder, and returns what the sink holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chillwatch.operators import rate as R
from chillwatch.session import new_work_dir
from chillwatch.sources import sinks
from chillwatch.sources.messages import stored_messages
from chillwatch.sources.tables import read_stream, read_table
from chillwatch.streaming import jobs as J
from chillwatch.streaming import outbox

# Every micro-batch costs some seconds, however small it is, so a backlog of many small files is taken in batches by size.
BATCH_BYTES = 256 * 1024 ** 2


def _drain(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def ingest_telemetry_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    work = new_work_dir(spark, "ingest-stream")
    _drain(J.start_ingest(stored_messages(spark, data_dir, max_bytes_per_trigger=BATCH_BYTES), f"{work}/raw_readings", f"{work}/dead_letters",
                          f"{work}/load_rejects", f"{work}/checkpoint"))
    return J.read_raw(spark, f"{work}/raw_readings")


def stream_message_router(spark: SparkSession, data_dir: str) -> DataFrame:
    work = new_work_dir(spark, "router")
    _drain(J.start_router(stored_messages(spark, data_dir, max_bytes_per_trigger=BATCH_BYTES), f"{work}/telemetry", f"{work}/dead_letters",
                          f"{work}/checkpoint"))
    routed = [sinks.read_loads(spark, f"{work}/{table}").select(
        "partition", "offset", F.lit(sink).alias("sink"), F.col("value").alias("payload"))
        for sink, table in (("telemetry", "telemetry"), ("dead_letter", "dead_letters"))
        if sinks.exists(spark, f"{work}/{table}")]
    out = routed[0]
    for r in routed[1:]:
        out = out.unionByName(r)
    return out


def stream_container_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    work = new_work_dir(spark, "summary-stream")
    _drain(J.start_container_summary(read_stream(spark, data_dir, "raw_readings", max_bytes_per_trigger=BATCH_BYTES), f"{work}/summary",
                                     f"{work}/checkpoint",
                                     state_partitions=spark.sparkContext.defaultParallelism))
    return J.read_summary(spark, f"{work}/summary")


def stream_arbitrage_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    work = new_work_dir(spark, "alert-stream")
    _drain(J.start_arbitrage_alerts(read_stream(spark, data_dir, "raw_readings", max_bytes_per_trigger=BATCH_BYTES), R.price_list(spark),
                                    f"{work}/alerts", f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/alerts")


def stream_transit_arbitrage(spark: SparkSession, data_dir: str) -> DataFrame:
    work = new_work_dir(spark, "transit-stream")
    _drain(J.start_transit_arbitrage(read_stream(spark, data_dir, "raw_readings", max_bytes_per_trigger=BATCH_BYTES),
                                     read_table(spark, data_dir, "market_prices"),
                                     read_table(spark, data_dir, "route_distances"),
                                     f"{work}/transit", f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/transit")


def live_reroute_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """From telemetry messages to each container's current reroute recommendation, in one stream."""
    work = new_work_dir(spark, "reroute-board")
    _drain(J.start_reroute_board(stored_messages(spark, data_dir, max_bytes_per_trigger=BATCH_BYTES), read_table(spark, data_dir, "market_prices"),
                                 read_table(spark, data_dir, "route_distances"), f"{work}/raw_readings", f"{work}/dead_letters",
                                 f"{work}/load_rejects", f"{work}/board", f"{work}/checkpoint"))
    return J.read_board(spark, f"{work}/board")


def stream_alert_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """The digests sent while readings were loaded day by day."""
    work = new_work_dir(spark, "alert-outbox")
    _drain(outbox.start_filing(read_stream(spark, data_dir, "raw_readings", max_bytes_per_trigger=BATCH_BYTES), f"{work}/by_day", f"{work}/checkpoint"))
    outbox.send_due_digests(spark, f"{work}/by_day", read_table(spark, data_dir, "market_prices"),
                            read_table(spark, data_dir, "route_distances"), f"{work}/outbox", f"{work}/state")
    return outbox.read_outbox(spark, f"{work}/outbox")
