"""Telemetry message streams: a Kafka topic, or a folder of stored messages.

Either way the stream has the columns ``partition, offset, published_at,
value`` (value as UTF-8 text), so validation and loading do not depend on
where the messages come from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chillwatch.schemas import SENSOR_MESSAGES
from chillwatch.sources.tables import read_stream


def kafka_messages(spark: SparkSession, bootstrap_servers: str, topic: str,
                   starting_offsets: str = "earliest", **options: str) -> DataFrame:
    """Subscribe to a Kafka topic (requires the Spark Kafka connector on the classpath)."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load().select(
        F.col("partition").cast("int").alias("partition"), F.col("offset").cast("bigint").alias("offset"),
        # Broker time as UTC wall-clock time, whatever the session time zone.
        F.convert_timezone(F.current_timezone(), F.lit("UTC"), F.col("timestamp").cast("timestamp_ntz"))
        .alias("published_at"),
        F.col("value").cast("string").alias("value"))


def stored_messages(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None,
                    max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Stream the stored sensor_messages table of a folder, from its first file."""
    return read_stream(spark, data_dir, "sensor_messages", max_files_per_trigger, max_bytes_per_trigger)


def write_kafka(df: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Publish the ``value`` column of a batch to a Kafka topic, without a key."""
    (df.select(F.col("value").cast("string"))
     .write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
     .option("topic", topic).save())


__all__ = ["kafka_messages", "stored_messages", "write_kafka", "SENSOR_MESSAGES"]
