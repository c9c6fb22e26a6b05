"""Batch and streaming readers for the tables of a data folder.

Each table is stored as ``<folder>/<name>.parquet`` (a file or a folder of
files). Readers always pass the explicit schema so that a scan never infers
types and column pruning / filter pushdown reach the parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chillwatch.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


# Tables whose rows grow with the fleet's activity (the others are small dimensions and logs).
FACT_TABLES = ("raw_readings", "sensor_messages")


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over all cores when it has fewer input partitions than the session's parallelism.

    A small table stored as one row group is read by a single task, which
    would then do every map-side step (joins to dimensions, JSON parsing,
    partial aggregation) alone. Large inputs already have many partitions
    and are returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= parallelism:
        return df
    return df.repartition(parallelism)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema (fact tables spread over all cores)."""
    df = spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))
    return spread(df) if name in FACT_TABLES else df


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def read_stream(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None,
                max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Read one input table as a file stream, from its first file on.

    A table stored as a folder streams every parquet file that lands in it; a
    table stored as a single file streams that file. A micro-batch takes up to
    ``max_files_per_trigger`` files, or as many as fit ``max_bytes_per_trigger``
    (one at least); only one of the two may be given.
    """
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    path = table_path(data_dir, name)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


def read_inputs(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in names]
