"""From raw documents to packed training sequences, in four stages.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame, which is
written as Parquet and read back for the next one. All but the last return
documents with the columns they came with.

    from corpus_pipeline import run
    run(spark, "/data/corpus").write.parquet("/data/sequences")
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chillwatch.llm import decontamination, packing, resampling, similar_texts
from chillwatch.session import new_work_dir
from chillwatch.sources.sinks import materialize
from chillwatch.sources.tables import table_path


def _whole(docs: DataFrame) -> DataFrame:
    """The columns that the stages read, and ``document`` with all columns as they are, whatever their names."""
    return docs.select("doc_id", "text", F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"))


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that the quality sample selects."""
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    return resampling.resample(_whole(docs), labels).where("selected").select("document.*")


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each class of near-duplicates."""
    return similar_texts.one_of_each(_whole(docs)).select("document.*")


def unseen_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that contain benchmark items."""
    return decontamination.without_leaks(_whole(docs), spark.read.parquet(table_path(data_dir, "benchmark"))).select("document.*")


def sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents, of which none are near-duplicates any more, into training sequences."""
    return packing.pack(docs)


STAGES = [
    ("quality", good_documents),
    ("near duplicates", distinct_documents),
    ("benchmark decontamination", unseen_documents),
    ("packing", sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; intermediate tables go to the shared work folder."""
    docs, folder = spark.read.parquet(table_path(data_dir, "documents")), new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = materialize(stage(spark, docs, data_dir), f"{folder}/{number}")
    return docs
