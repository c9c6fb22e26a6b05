"""Digest number formatting: plain decimals, never exponent notation."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType

from chillwatch.functions.text import canonical, display, plain_double


def test_plain_double(spark):
    values = [13.0, 12.345, 0.0001, 12345678.0, 1.5e-7, -0.25, float("nan"), None]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r.s for r in df.select(F.coalesce(plain_double(F.col("x")), F.lit("None")).alias("s")).collect()]
    assert got == ["13.0", "12.345", "0.0001", "12345678.0", "0.00000015", "-0.25", "nan", "None"]


def test_display_and_canonical(spark):
    df = spark.createDataFrame([(1.1, None)], "d double, m decimal(10,2)").withColumn(
        "m2", F.lit("1.10").cast(DecimalType(10, 2)))
    row = df.select(display(F.col("d"), DoubleType()).alias("d"), display(F.col("m"), DecimalType(10, 2)).alias("m"),
                    display(F.col("m2"), DecimalType(10, 2)).alias("m2"),
                    canonical(F.col("m2"), DecimalType(10, 2)).alias("c")).first()
    assert (row.d, row.m, row.m2, row.c) == ("1.1", "None", "1.10", 1.1)
