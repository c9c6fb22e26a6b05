"""Reports over a folder of tables: each applies one operator to the whole of its table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chillwatch.llm import (decontamination, katz, license_scan, main_text, packing, resampling, sharding,
                            similar_texts, token_counts, url_rules, whitening)
from chillwatch.sources.tables import table_path

SHARDS = [f"shard-{k:03d}" for k in range(64)]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def quality_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's weight as good text and whether the quality sample keeps it."""
    kept = resampling.resample(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))
    return kept.select("doc_id", "log_weight", "sampling_key", "selected")


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices in each document, with where the phrases stand."""
    found = license_scan.find_licenses(_table(spark, data_dir, "documents").select("doc_id", "text"))
    phrases = F.filter("matches", lambda m: m["template"].isin([t.text for t in license_scan.PHRASES]))
    places = F.flatten(F.transform(phrases, lambda m: m["places"]))
    labels = lambda entries: F.array_join(F.array_sort(F.array_distinct(F.transform(entries, lambda m: m["label"]))), ",")
    return found.select("doc_id", "n_words", F.size(places).cast("long").alias("n_base"),
                        F.array_min(places).alias("first_word"), F.array_max(places).alias("last_word"),
                        labels(phrases).alias("base_labels"), labels(F.col("matches")).alias("labels"),
                        F.coalesce(F.array_max(F.transform("matches", lambda m: m["containment"])), F.lit(0.0)).alias("score"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard that each document belongs to."""
    return sharding.place(_table(spark, data_dir, "documents").select("doc_id"), "doc_id", SHARDS)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and unigram tokens of each document."""
    counted = token_counts.with_token_counts(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return counted.select("doc_id", "n_words", "n_tokens")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, deciding site rule and verdict of each page's URL."""
    judged = url_rules.judge_urls(_table(spark, data_dir, "pages").select("page_id", "url"), url_rules.rules_table(spark))
    return judged.select("page_id", "host", "path", F.when(~F.startswith("rule", F.lit("*")), F.col("rule")).alias("rule"), "verdict")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of each document and how many others it is linked to."""
    return similar_texts.near_duplicates(_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training sequences of up to 2,048 words, each with the documents it holds."""
    docs = _table(spark, data_dir, "documents")
    classes = similar_texts.near_duplicates(docs).where("n_links > 0").select("doc_id", "class_id")
    return packing.pack(docs, classes)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain benchmark items, with the item and how closely it is followed."""
    return decontamination.find_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of each document under a model of the four fifths that are not held out, and under word frequencies."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    return katz.score_texts(_table(spark, data_dir, "documents"), held_out)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coordinates of each embedding along the 16 directions of most variance, scaled to variance one."""
    return whitening.whiten(_table(spark, data_dir, "embeddings"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of each web page without markup, menus, adverts and comments."""
    return main_text.extract(_table(spark, data_dir, "pages")).select("page_id", "url", "text", "n_chars")
