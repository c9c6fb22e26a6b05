"""Message ingestion jobs over a folder holding sensor_messages (and raw_readings for encoding)."""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chillwatch.operators import ingest as I
from chillwatch.schemas import RAW_COLUMNS, RAW_READINGS
from chillwatch.session import new_work_dir
from chillwatch.sources import sinks
from chillwatch.sources.tables import read_table


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sensor_messages")


def validate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.validate(_messages(spark, data_dir))


def dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.dead_letters(I.classify(_messages(spark, data_dir)))


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.decode(_messages(spark, data_dir))


def load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rejects to a reject table of their own and return what it holds."""
    return sinks.materialize(I.load_rejects(I.classify(_messages(spark, data_dir))), new_work_dir(spark, "load-rejects"))


def encode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the readings as messages to a telemetry sink and return what it holds."""
    return sinks.materialize(I.encode(read_table(spark, data_dir, "raw_readings")), new_work_dir(spark, "telemetry"))


def message_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.redeliveries(_messages(spark, data_dir))


def message_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.quality_summary(I.classify(_messages(spark, data_dir)))


def batch_identity(messages: DataFrame) -> str:
    """A load id that names a set of messages by its offset range per topic partition.

    Only one row per topic partition reaches the driver.
    """
    spans = (messages.groupBy("partition")
             .agg(F.min("offset").alias("lo"), F.max("offset").alias("hi"), F.count(F.lit(1)).alias("n"))
             .orderBy("partition").collect())
    text = ";".join(f"{r.partition}:{r.lo}-{r.hi}:{r.n}" for r in spans)
    return "batch-" + hashlib.sha256(text.encode()).hexdigest()[:24]


def not_yet_loaded(messages: DataFrame, *tables: str) -> DataFrame:
    """The messages whose place in the topic is in none of the committed loads of ``tables`` (the raw table first)."""
    spark = messages.sparkSession
    loads = sinks.committed_values(spark, tables[0], "load_id")
    if not loads:
        return messages
    low, high = messages.agg(F.min("offset"), F.max("offset")).first()
    known = [sinks.read_loads(spark, t).where(F.col("load_id").isin(loads) & F.col("offset").between(low, high))
             .select("partition", "offset") for t in tables if sinks.committed_values(spark, t, "load_id")]
    return messages.join(reduce(DataFrame.union, known).distinct(), ["partition", "offset"], "left_anti").select(messages.columns)


def load_messages(messages: DataFrame, raw_table: str, dead_letter_table: str, reject_table: str,
                  load_id: str | None = None, raw_table_name: str | None = None) -> bool:
    """Load a stored batch of messages: dead letters, load rejects and raw rows, idempotently.

    Two passes over the messages and no cache of the whole batch: the first
    writes the (few) messages that will not be loaded to a staging table,
    which is split into dead letters and rejects; the second writes the
    loaded rows. The raw partition is written last and marks the load as
    done. Returns False (and writes nothing) when this batch was already loaded;
    of a batch that overlaps earlier loads only the new messages are loaded.
    With ``raw_table_name`` the raw table is also created in the catalog if
    absent and the new load is registered there.
    """
    spark = messages.sparkSession
    load_id = load_id or batch_identity(messages)

    def register() -> None:
        if raw_table_name:
            sinks.register_table(spark, raw_table_name, raw_table, RAW_READINGS)
            sinks.add_load(spark, raw_table_name, load_id)

    if sinks.is_committed(spark, raw_table, load_id):
        register()
        return False
    classified = I.classify(not_yet_loaded(messages, raw_table, dead_letter_table, reject_table))
    staging = new_work_dir(spark, f"unloaded-{load_id}")
    (classified.where(F.col("outcome") != I.LOADED)
     .select("partition", "offset", "value", "is_valid", "error_kind", "error", "load_reason")
     .write.parquet(staging))
    unloaded = spark.read.parquet(staging)
    sinks.write_load(I.dead_letters(unloaded), dead_letter_table, load_id)
    sinks.write_load(I.load_rejects(unloaded), reject_table, load_id)
    sinks.write_load(I.loadable_readings(classified), raw_table, load_id)
    register()
    return True


def read_raw(spark: SparkSession, raw_table: str) -> DataFrame:
    """The loaded raw readings, in raw-table columns."""
    return sinks.read_loads(spark, raw_table).select(*RAW_COLUMNS)


def batch_load_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all of sensor_messages into a fresh raw table, twice; the second run adds nothing."""
    work = new_work_dir(spark, "batch-load")
    tables = (f"{work}/raw_readings", f"{work}/dead_letters", f"{work}/load_rejects")
    messages = _messages(spark, data_dir)
    load_messages(messages, *tables)
    load_messages(messages, *tables)
    return read_raw(spark, tables[0])
