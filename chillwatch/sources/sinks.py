"""Idempotent table writes.

Tables are parquet folders partitioned by a load identifier. Writing a load
replaces exactly its own partition, so repeating a load (a re-run backfill, a
micro-batch replayed after a failure) leaves one copy of its rows. A load
counts as committed once its partition holds the ``_SUCCESS`` marker.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from chillwatch.session import session_conf


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def load_partition(table: str, load_id: str) -> str:
    return f"{table.rstrip('/')}/load_id={load_id}"


def is_committed(spark: SparkSession, table: str, load_id: str) -> bool:
    return exists(spark, f"{load_partition(table, load_id)}/_SUCCESS")


def write_load(df: DataFrame, table: str, load_id: str) -> None:
    """Write ``df`` as load ``load_id`` of ``table``, replacing any earlier attempt of that load."""
    df.write.mode("overwrite").parquet(load_partition(table, load_id))


def read_loads(spark: SparkSession, table: str, schema=None) -> DataFrame:
    """All committed loads of ``table`` (the ``load_id`` partition column included)."""
    reader = spark.read.option("basePath", table)
    if schema is not None:
        reader = reader.schema(schema)
    loads = [load_partition(table, load_id) for load_id in committed_values(spark, table, "load_id")]
    return reader.parquet(*(loads or [f"{table.rstrip('/')}/load_id=*"]))


def committed_values(spark: SparkSession, root: str, prefix: str) -> list[str]:
    """Partition values ``<prefix>=<value>`` under ``root`` whose folder holds ``_SUCCESS``, in order."""
    if not exists(spark, root):
        return []
    fs, path = _fs_path(spark, root)
    below = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    names = [st.getPath().getName() for st in fs.listStatus(path)
             if st.isDirectory() and fs.exists(below(st.getPath(), "_SUCCESS"))]
    return sorted(n.split("=", 1)[1] for n in names if n.startswith(f"{prefix}="))


def feed_id(spark: SparkSession, checkpoint: str) -> str:
    """The name that belongs to a stream checkpoint: made with it, kept beside it, and later than all earlier ones.

    Load ids carry it, so that a second feed into a table, or one that starts
    over with a new checkpoint, never replaces what another has loaded.
    """
    fs, folder = _fs_path(spark, f"{checkpoint.rstrip('/')}.feed")
    if not fs.exists(folder):
        fs.mkdirs(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder, f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"))
    return fs.listStatus(folder)[0].getPath().getName()


def materialize(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` once as a parquet table at ``folder`` and read it back.

    Cuts the lineage (a lost executor re-reads the table instead of
    recomputing the plan) and lets several later steps read one result.
    """
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def compact(spark: SparkSession, table: str, fold: Callable[[DataFrame], DataFrame]) -> int:
    """Write all committed loads of ``table``, folded into one set of rows, as few files; returns how many loads it covers.

    The loads stay, so readers that are at work go on undisturbed and loading
    stays idempotent. :func:`read_compacted` reads the newest compacted rows
    and only the loads since. ``fold`` has to give the same result when it
    is applied again together with further loads.
    """
    loads = committed_values(spark, table, "load_id")
    root, version = f"{table.rstrip('/')}_compacted", f"{time.time_ns():020d}"
    rows = fold(read_compacted(spark, table))
    covered = spark.createDataFrame([(load_id,) for load_id in loads], "load_id string")
    covered.coalesce(1).write.parquet(f"{root}/loads/version={version}")
    write_few_files(rows, f"{root}/rows/version={version}")  # last: only now does the version count
    return len(loads)


def read_compacted(spark: SparkSession, table: str) -> DataFrame:
    """The newest compacted rows of ``table`` and the committed loads since, in the columns of the compacted rows."""
    root = f"{table.rstrip('/')}_compacted"
    versions = committed_values(spark, f"{root}/rows", "version")
    if not versions:
        return read_loads(spark, table).drop("load_id")
    rows = spark.read.parquet(f"{root}/rows/version={versions[-1]}")
    covered = {row["load_id"] for row in spark.read.parquet(f"{root}/loads/version={versions[-1]}").collect()}
    since = [load_partition(table, v) for v in committed_values(spark, table, "load_id") if v not in covered]
    return rows.unionByName(spark.read.parquet(*since).select(rows.columns)) if since else rows


def write_few_files(df: DataFrame, path: str, file_size: str = "256m") -> None:
    """Write ``df`` in as many files as its size needs, whatever its number of partitions."""
    with session_conf(df.sparkSession, {"spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
                                        "spark.sql.adaptive.advisoryPartitionSizeInBytes": file_size}):
        df.hint("rebalance").write.parquet(path)


def _ddl_type(data_type) -> str:
    return data_type.simpleString().upper()


def register_table(spark: SparkSession, name: str, table: str, schema) -> None:
    """Create catalog table ``name`` over the load-partitioned folder ``table`` if it does not exist.

    SQL clients can then read the loads by name; :func:`add_load` registers
    each new load partition.
    """
    columns = ", ".join(f"`{f.name}` {_ddl_type(f.dataType)}" for f in schema.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}, load_id STRING) "
              f"USING parquet PARTITIONED BY (load_id) LOCATION '{table.rstrip('/')}'")


def add_load(spark: SparkSession, name: str, load_id: str) -> None:
    """Register one written load as a partition of catalog table ``name``."""
    spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS PARTITION (load_id = '{load_id}')")
