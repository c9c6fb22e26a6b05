"""Explicit schemas of every input table; nothing is inferred."""

from pyspark.sql.types import (
    BooleanType, DecimalType, DoubleType, IntegerType, LongType, StringType,
    StructField, StructType, TimestampNTZType,
)

RAW_READINGS = StructType([
    StructField("container_id", StringType()),
    StructField("commodity", StringType()),
    StructField("origin", StringType()),
    StructField("destination", StringType()),
    StructField("temperature_c", DoubleType()),
    StructField("humidity_pct", DoubleType()),
    StructField("vibration_g", DoubleType()),
    StructField("event_timestamp", TimestampNTZType()),
    StructField("ingested_at", TimestampNTZType()),
])

# The eight fields a reading carries, in table order (ingested_at is added on load).
READING_COLUMNS = [f.name for f in RAW_READINGS.fields if f.name != "ingested_at"]
RAW_COLUMNS = [f.name for f in RAW_READINGS.fields]

SENSOR_MESSAGES = StructType([
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("published_at", TimestampNTZType()),
    StructField("value", StringType()),
])

MARKET_PRICES = StructType([
    StructField("commodity", StringType()),
    StructField("market", StringType()),
    StructField("price_per_kg", DecimalType(10, 2)),
    StructField("quality_premium", DecimalType(4, 2)),
])

ROUTE_DISTANCES = StructType([
    StructField("origin", StringType()),
    StructField("market", StringType()),
    StructField("distance_km", DoubleType()),
    StructField("travel_time_hours", DoubleType()),
])

ALERT_RUNS = StructType([
    StructField("run_id", LongType()),
    StructField("started_at", TimestampNTZType()),
    StructField("send_ok", BooleanType()),
])

PRICE_CHANGES = StructType([
    StructField("change_id", LongType()),
    *MARKET_PRICES.fields,
    StructField("effective_from", TimestampNTZType()),
    StructField("recorded_at", TimestampNTZType()),
])

ROUTE_CHANGES = StructType([
    StructField("change_id", LongType()),
    *ROUTE_DISTANCES.fields,
    StructField("effective_from", TimestampNTZType()),
    StructField("recorded_at", TimestampNTZType()),
])

TABLES = {
    "raw_readings": RAW_READINGS,
    "sensor_messages": SENSOR_MESSAGES,
    "market_prices": MARKET_PRICES,
    "route_distances": ROUTE_DISTANCES,
    "alert_runs": ALERT_RUNS,
    "price_changes": PRICE_CHANGES,
    "route_changes": ROUTE_CHANGES,
}
