"""The distributed row number under heavy skew, and agreement between the ranking and the top-1 path."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from chillwatch.operators.ranking import distributed_row_number, row_number_by_groups
from chillwatch.plans import transit as P


def test_hot_key_is_split_and_numbered_exactly(spark):
    # Made-up rows: key 'hot' holds a third of all rows; a null key and exact ties are included.
    n = 30_000
    base = spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot"))
         .when(F.col("id") % 97 == 1, F.lit(None).cast("string"))
         .otherwise(F.concat(F.lit("k"), (F.col("id") % 50).cast("string"))).alias("key"),
        (F.col("id") * 7919 % 1000).cast("double").alias("v"),
        F.when(F.col("id") % 11 == 0, F.lit(None).cast("double")).otherwise(F.col("id") % 5).alias("w"))
    order = [F.col("v").asc_nulls_last(), F.col("w").desc_nulls_last()]
    ranked = distributed_row_number(base, "key", order, "rank", num_partitions=16)
    exact = base.withColumn("rank", F.row_number().over(Window.partitionBy("key").orderBy(*order)))
    # Rows tied on (key, v, w) are identical, so compare the multiset of (key, v, w, rank).
    assert ranked.exceptAll(exact).count() == 0 and exact.exceptAll(ranked).count() == 0
    hot_parts = (base.repartitionByRange(16, F.col("key").asc_nulls_last(), *order)
                 .where(F.col("key") == "hot").select(F.spark_partition_id().alias("p")).distinct().count())
    assert hot_parts > 1


def test_groups_of_a_key_are_numbered_on_end(spark):
    # Made-up rows with null and empty keys, null and NaN values, and ties across groups.
    base = spark.range(6_000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).when(F.col("id") % 7 == 0, F.lit(""))
         .when(F.col("id") % 7 != 1, F.concat(F.lit("k"), F.col("id") % 5)).alias("key"),
        F.when(F.col("id") % 13 == 0, F.lit(float("nan"))).when(F.col("id") % 13 != 1, (F.col("id") % 8) / 4).alias("v"),
        F.when(F.col("id") % 11 != 0, F.col("id") * 7919 % 100).alias("w"))
    order = [F.col("v").asc_nulls_last(), F.col("w").desc_nulls_last()]
    groups = [(F.col("v"), False), (F.floor(F.col("w") / 10), True)]
    ranked = row_number_by_groups(base, "key", groups, order, "rank")
    exact = base.withColumn("rank", F.row_number().over(Window.partitionBy("key").orderBy(*order)))
    assert ranked.exceptAll(exact).count() == 0 and exact.exceptAll(ranked).count() == 0


def test_recommendation_is_rank_one(spark, small_dir):
    recs = P.reroute_recommendations(spark, small_dir).drop("reroute_recommendation")
    first = (P.ranked_alternatives(spark, small_dir).where(F.col("route_rank") == 1)
             .drop("route_rank", "event_timestamp"))
    assert recs.exceptAll(first).count() == 0 and first.exceptAll(recs).count() == 0


def test_options_are_not_shuffled(spark, small_dir):
    plan = P.ranked_alternatives(spark, small_dir)._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    shuffled = [step for step in plan.split("\n\n") if ") Exchange\n" in step]
    assert shuffled and not [step for step in shuffled if "humidity_pct" in step and "alternative_market" in step]
