"""Gap-free row numbers within a key, without sending a hot key to one task.

``Window.partitionBy(key).orderBy(...)`` sorts each key inside a single task,
so a container that reports a third of all readings would make one task do a
third of the work. Two ways around it:

* :func:`row_number_by_groups` cuts each key into groups by the first columns
  of the order, numbers each group, and adds the sizes of the groups before it.
  It fits orders whose first columns leave groups of moderate size, and few
  groups that differ in all but the last of these columns.
* :func:`distributed_row_number` takes any order. It range-partitions the rows
  on (key, order), so a hot key takes as many partitions as its size needs, and
  adds the row counts of a key's earlier partitions. Each partition boundary
  cuts at most one key, so the broadcast table of those counts has fewer than
  twice as many rows as there are partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chillwatch.session import work_root


PLACE = ["_key", "_part"]


def _as_text(c: Column) -> Column:
    """Text that is never null, as a null-safe join would shuffle the rows again."""
    return F.concat_ws("=", F.lit(""), c.cast("string"))


def place_by_group(df: DataFrame, key: str, group: Column, tasks: int | None = None) -> DataFrame:
    """``df`` with the columns ``PLACE``, each ``key`` and ``group`` in one of ``tasks`` partitions.

    Rows that are placed first and multiplied afterwards, with these columns
    carried along, are numbered by :func:`row_number_by_groups` where they are.
    """
    placed = df.withColumns(dict(zip(PLACE, (_as_text(F.col(key)), _as_text(group)))))
    return placed.repartition(*([tasks] if tasks else []), *PLACE)


def row_number_by_groups(df: DataFrame, key: str, groups: list[tuple[Column, bool]], order: list[Column],
                         out_col: str, counted: DataFrame | None = None) -> DataFrame:
    """Add ``out_col`` = 1, 2, ... within each ``key`` following ``order``.

    ``groups`` holds (value, descending) of what ``order`` sorts by first, or of
    something coarser that never contradicts it; nulls come last. The rows are
    shuffled once, by key and last group, unless :func:`place_by_group` has done so.
    ``counted`` may hold fewer rows that stand for those of ``df``, ``copies``
    each; the groups' sizes then come from it.
    """
    columns = [c for c in df.columns if c not in PLACE]
    if columns == df.columns:
        df = place_by_group(df, key, groups[-1][0])
    values = {f"_value{i}": value for i, (value, _) in enumerate(groups)}
    group = F.array(*[_as_text(value) for value, _ in groups[:-1]]).cast("string")
    counted = df.withColumn("copies", F.lit(1)) if counted is None else counted
    counted = counted.withColumns(values).withColumns({"_key": _as_text(F.col(key)), "_part": _as_text(groups[-1][0]), "_group": group})
    sizes = counted.groupBy(*PLACE, "_group").agg(F.sum("copies").alias("_n"), *[F.min(v).alias(v) for v in values])
    sorts = [F.desc_nulls_last(v) if down else F.asc_nulls_last(v) for v, (_, down) in zip(values, groups)]
    before = Window.partitionBy("_key").orderBy(*sorts).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*PLACE, "_group", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    # One row per place: joined on the columns by which the rows lie, so that they stay there.
    offsets = offsets.groupBy(*PLACE).agg(F.map_from_entries(F.collect_list(F.struct("_group", "_offset"))).alias("_offsets"))
    numbered = (df.withColumn("_group", group)
                .withColumn("_number", F.row_number().over(Window.partitionBy(*PLACE, "_group").orderBy(*order))))
    return numbered.join(offsets, PLACE).select(*columns, (F.col("_number") + F.col("_offsets")[F.col("_group")]).cast("int").alias(out_col))


def distributed_row_number(df: DataFrame, key: str, order: list[Column], out_col: str,
                           num_partitions: int | None = None) -> DataFrame:
    """Add ``out_col`` = 1, 2, ... within each ``key`` following ``order``.

    ``order`` holds sort orders (``col.asc_nulls_last()`` and the like). Rows
    tied on ``key`` and every order column receive consecutive numbers in an
    arbitrary order, so the order should be total up to identical rows.
    """
    spark = df.sparkSession
    n = num_partitions or max(int(spark.conf.get("spark.sql.shuffle.partitions")),
                              spark.sparkContext.defaultParallelism)
    ranged = (df.repartitionByRange(n, F.col(key).asc_nulls_last(), *order)
              .withColumn("_pid", F.spark_partition_id()))
    local_w = Window.partitionBy("_pid", key).orderBy(*order)
    # The numbering and the counts must see the same boundaries, also after a lost executor.
    work_root(spark)
    local = ranged.withColumn("_local_rank", F.row_number().over(local_w)).checkpoint()

    # Rows per (partition, key) and the running total of earlier partitions for
    # keys cut by a partition boundary. Keys wholly inside one partition need no offset.
    counts = local.groupBy("_pid", key).agg(F.max("_local_rank").alias("_n"))
    spans = Window.partitionBy(key)
    earlier = Window.partitionBy(key).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (counts.withColumn("_parts", F.count(F.lit(1)).over(spans))
               .where(F.col("_parts") > 1)
               .withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
               .select(F.col("_pid").alias("_o_pid"), F.col(key).alias("_o_key"), "_offset"))
    # At most two boundary keys per partition: the table is bounded by 2 * n rows.
    joined = local.join(F.broadcast(offsets),
                        (F.col("_pid") == F.col("_o_pid")) & F.col(key).eqNullSafe(F.col("_o_key")), "left")
    return joined.select(
        *df.columns,
        (F.col("_local_rank") + F.coalesce(F.col("_offset"), F.lit(0))).cast("int").alias(out_col))
