"""Keep the documents that read like known good text, by importance resampling.

Two generative models over hashed word and word-pair buckets are counted: one
from documents labelled good, one from all documents. A document's log weight
is the log ratio of its probabilities under the two. The sample is the top k of
log weight plus Gumbel noise, which draws k documents without replacement in
proportion to their weights.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chillwatch.llm import text as words
from chillwatch.session import work_root

# Buckets of the hashed n-grams: bounds both models, whatever the corpus.
BUCKETS = 1 << 14
# Labelled rows that the target model and the sample size are taken from at most.
LABELLED_ROWS = 50_000
# Share of the labelled good documents whose weight the sample size must reach.
KEEP_GOOD = 0.999
_LETTERS = words.alphabet(punctuation=True, fold=False)
_SCALE = 1 << 20


class WeightModel(NamedTuple):
    """Log ratio of target to raw probability of each bucket."""

    log_ratio: np.ndarray


def _features(column: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """(bucket, text number) of the words and of the word pairs in a batch."""
    found = words.find_words(*words.text_bytes(column), _LETTERS)
    pairs, bounds = words.shingles(found, 2)
    n = np.uint64(BUCKETS)
    return [((found.hash % n).astype(np.int64), words.owners(found.bounds)),
            ((pairs % n).astype(np.int64), words.owners(bounds))]


def _count_buckets(batches):
    raw, target = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
    for batch in batches:
        marks = batch.column(1).fill_null(False).to_numpy(zero_copy_only=False).astype(bool)
        for a, b in words.slices(batch.column(0)):
            for bucket, text in _features(batch.column(0).slice(a, b - a)):
                raw += np.bincount(bucket, minlength=BUCKETS)
                target += np.bincount(bucket[marks[a:b][text]], minlength=BUCKETS)
    used = np.flatnonzero(raw)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(raw[used]), pa.array(target[used])],
                                     ["bucket", "raw", "target"])


def labelled_sample(labels: DataFrame, rows: int = LABELLED_ROWS) -> DataFrame:
    """At most ``rows`` labelled ids with ``good``, drawn by the hash of the id."""
    return (labels.where(F.col("doc_id").isNotNull() & F.col("quality").isNotNull())
            .groupBy("doc_id").agg((F.min("quality") > 0).alias("good"))
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))


def fit(docs: DataFrame, sample: DataFrame) -> WeightModel:
    """Count both models over all ``docs``; ``sample`` (doc_id, good) is small and broadcast."""
    marked = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id", "left").select("text", "good")
    rows = (marked.mapInArrow(_count_buckets, "bucket long, raw long, target long")
            .groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")).collect())
    raw, target = np.zeros(BUCKETS), np.zeros(BUCKETS)
    for bucket, all_texts, good_texts in rows:
        raw[bucket], target[bucket] = all_texts, good_texts
    if not target.any():
        return WeightModel(np.zeros(BUCKETS))
    smooth = lambda counts: np.log((counts + 1) / (counts.sum() + BUCKETS))
    return WeightModel(smooth(target) - smooth(raw))


def log_weight(model: WeightModel, text: Column) -> Column:
    """Log ratio of a text's probability under the target and the raw model (0 for null or empty)."""

    @F.arrow_udf("double")
    @words.in_slices
    def weigh(column: pa.Array) -> pa.Array:
        total = np.zeros(len(column))
        for bucket, number in _features(column):
            total += np.bincount(number, model.log_ratio[bucket], minlength=len(column))
        return pa.array(total)

    return weigh(text)


def gumbel(key: Column, seed: int) -> Column:
    """Standard Gumbel noise that depends on ``key`` and ``seed`` alone, so a recomputed row keeps it."""
    uniform = (F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(1 << 52)) + F.lit(0.5)) / F.lit(float(1 << 52))
    return -F.log(-F.log(uniform))


def kth_largest(rows: DataFrame, column: str, k: int, bins: int = 4096) -> int | None:
    """The k-th largest value of a whole-number column, by counting ever narrower ranges (null if k is 0)."""
    low, high, n = rows.agg(F.min(column), F.max(column), F.count(column)).first()
    if k < 1 or not n:
        return None
    k = min(k, n)
    while low < high:
        width = (high - low) // bins + 1
        part = rows.where(F.col(column).between(low, high))
        counts = part.groupBy(F.expr(f"({column} - {low}) div {width}").alias("bin")).count().collect()
        for at, count in sorted(((r[0], r[1]) for r in counts), reverse=True):
            if k <= count:
                low, high = low + at * width, min(high, low + (at + 1) * width - 1)
                break
            k -= count
    return low


def resample(docs: DataFrame, labels: DataFrame, k: int | None = None, seed: int = 7) -> DataFrame:
    """``docs`` with ``log_weight``, ``sampling_key`` and ``selected``.

    ``labels`` has doc_id and quality (above 0: good). ``k`` documents are
    selected; by default so many that all but one in a thousand of the labelled
    good ones are. Rows that tie with the last one
    selected are selected too, so repeated rows stay or go together. Without a
    good label every document weighs 0 and all are selected. Null and empty
    texts weigh 0. Input columns with the three names are replaced.
    """
    spark = docs.sparkSession
    work_root(spark)
    sample = spark.createDataFrame(labelled_sample(labels).collect(), "doc_id long, good boolean")
    half = F.pmod(F.xxhash64("doc_id"), F.lit(2))  # the sample size is judged by labelled rows that the model hasn't seen
    model = fit(docs, sample.where(half == 0))
    weight = log_weight(model, F.col("text"))
    noise = gumbel(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), seed)
    key = ((F.col("log_weight") + noise) * _SCALE).cast("long")
    keys = (docs.select("doc_id", weight.alias("log_weight")).withColumn("sampling_key", key).checkpoint())
    if k is None:
        good = keys.join(F.broadcast(sample.where(F.col("good") & (half == 1))), "doc_id")
        cut = good.agg(F.percentile_approx("sampling_key", 1 - KEEP_GOOD, 10_000)).first()[0]
        k = keys.count() if cut is None else keys.where(F.col("sampling_key") >= cut).count()
    last = kth_largest(keys, "sampling_key", k)
    return (docs.withColumn("log_weight", weight).withColumn("sampling_key", key)
            .withColumn("selected", F.lit(False) if last is None else F.col("sampling_key") >= last))
