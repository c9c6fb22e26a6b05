"""Rate family: after one hour's spoilage, does the secondary market pay more?

* :func:`clean_telemetry` – upper-cased ids, sensor values rounded, event time
  renamed ``telemetry_at``; no row is dropped.
* :func:`spoilage_risk` – hourly spoilage rate and health label from the
  rounded values.
* :func:`price_list` – the built-in list of primary and secondary prices.
* :func:`rate_arbitrage` – each priced reading with the expected primary
  payout after one hour's loss, the margin of the secondary market and the
  decision.
* :func:`arbitrage_alerts` – high-risk readings whose (rounded) margin is
  positive, with an alert message.

Money stays in decimals end to end; rounding is half away from zero.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, StringType, StructField, StructType

from chillwatch.functions import rules
from chillwatch.operators.joins import bounded_broadcast

# Built-in price list, USD per kg: (commodity, primary market price, secondary market price).
DEFAULT_PRICES = (
    ("Avocado", Decimal("4.50"), Decimal("3.80")),
    ("Mango", Decimal("3.20"), Decimal("2.70")),
    ("Banana", Decimal("1.80"), Decimal("1.40")),
    ("Tomato", Decimal("2.10"), Decimal("1.60")),
)

PRICE_LIST_SCHEMA = StructType([
    StructField("commodity", StringType()),
    StructField("primary_price_usd", DecimalType(10, 2)),
    StructField("secondary_price_usd", DecimalType(10, 2)),
    StructField("effective_date", DateType()),
])

CLEAN_COLUMNS = ["container_id", "commodity", "origin", "destination", "temperature_c",
                 "humidity_pct", "vibration_g", "telemetry_at", "ingested_at"]

RATE_ARBITRAGE_COLUMNS = ["container_id", "commodity", "origin", "destination", "telemetry_at",
                          "container_health_status", "primary_price_usd", "secondary_price_usd",
                          "expected_primary_payout_usd", "arbitrage_margin_usd", "decision_action"]

MONEY = DecimalType(10, 2)


def clean_telemetry(raw: DataFrame) -> DataFrame:
    """Standardise raw readings: upper-case ids, T and H to 2 places, vibration to 3."""
    return raw.select(
        F.upper("container_id").alias("container_id"), "commodity", "origin", "destination",
        F.round("temperature_c", 2).alias("temperature_c"),
        F.round("humidity_pct", 2).alias("humidity_pct"),
        F.round("vibration_g", 3).alias("vibration_g"),
        F.col("event_timestamp").alias("telemetry_at"), "ingested_at")


def spoilage_risk(clean: DataFrame) -> DataFrame:
    """Hourly spoilage rate and health status from the rounded temperature and humidity."""
    return clean.select(*[c for c in CLEAN_COLUMNS if c != "ingested_at"],
                        rules.spoilage_rate().alias("hourly_spoilage_rate"),
                        rules.health_status().alias("container_health_status"))


def price_list(spark: SparkSession, prices=DEFAULT_PRICES, effective_date: dt.date | None = None) -> DataFrame:
    """The primary / secondary price of each commodity, stamped with the date it applies to.

    ``effective_date`` defaults to the session's current date.
    """
    rows = [(c, p, s, effective_date) for c, p, s in prices]
    df = spark.createDataFrame(rows, PRICE_LIST_SCHEMA)
    if effective_date is None:
        df = df.withColumn("effective_date", F.current_date())
    return df


def _payout(primary: Column, rate: Column) -> Column:
    return primary * (F.lit(Decimal(1)).cast(DecimalType(3, 2)) - rate)


def rate_arbitrage(risk: DataFrame, prices: DataFrame, price_rows: int | None = None) -> DataFrame:
    """Priced readings with payout, margin and decision.

    Inner join on commodity: readings of an unlisted commodity are dropped.
    ``expected_primary_payout_usd`` is ``round(primary * (1 - rate), 2)``;
    ``arbitrage_margin_usd`` is ``round(secondary - primary * (1 - rate), 2)``
    from the unrounded payout; the decision reads the unrounded margin.
    ``price_rows`` is the length of the price list, where it is known.
    """
    p = bounded_broadcast(prices.select("commodity", "primary_price_usd", "secondary_price_usd"), source=prices, known_rows=price_rows)
    joined = risk.join(p, "commodity", "inner")
    payout = _payout(F.col("primary_price_usd"), F.col("hourly_spoilage_rate"))
    margin = F.col("secondary_price_usd") - payout
    return joined.select(
        "container_id", "commodity", "origin", "destination", "telemetry_at", "container_health_status",
        "primary_price_usd", "secondary_price_usd",
        F.round(payout, 2).cast(MONEY).alias("expected_primary_payout_usd"),
        F.round(margin, 2).cast(MONEY).alias("arbitrage_margin_usd"),
        F.when(margin > 0, F.lit(rules.DECISION_REROUTE)).otherwise(F.lit(rules.DECISION_KEEP))
        .alias("decision_action"))


def alert_message(container: Column, margin: Column) -> Column:
    """Alert text naming the container and the gain per kg, to two places."""
    return F.concat(F.lit("[ARBITRAGE ALERT] Container "), F.coalesce(container, F.lit("None")),
                    F.lit(" is degrading! Rerouting to secondary market secures financial gain of $"),
                    margin.cast(MONEY).cast("string"), F.lit("/kg."))


def arbitrage_alerts(arbitrage: DataFrame) -> DataFrame:
    """High-risk readings whose margin, as rounded to cents, is positive."""
    margin = F.coalesce(F.col("arbitrage_margin_usd"), F.lit(Decimal(0)).cast(MONEY))
    hits = arbitrage.where((F.col("container_health_status") == rules.HEALTH_LABELS[0]) & (margin > 0))
    return hits.select("container_id", "commodity", "telemetry_at", "arbitrage_margin_usd",
                       alert_message(F.col("container_id"), F.col("arbitrage_margin_usd")).alias("message"))
