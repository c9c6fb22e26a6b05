"""Find training documents that contain benchmark items, also edited or paraphrased ones.

Runs of three words that chance would hardly produce (judged by how frequent
their words are in the corpus) are an item's seeds. Passages that hold a seed
are joined to the seed's items, and each such pair is scored by a Smith-Waterman
alignment of their words, so that replaced, missing or added words only lower
the score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chillwatch.llm import text as words
from chillwatch.llm.license_scan import count_tokens, lookup
from chillwatch.operators.joins import bounded_broadcast
from chillwatch.session import work_root

SEED = 3
# A run of words is rare if unrelated text of the corpus' size would hold it at most this often.
CHANCE = 1.0
# Alignment score (1 per equal word, -1 per other, missing or added word) over the item's number of words.
THRESHOLD = 0.5
# Positions in the fixed-size table that sorts out passages without seeds before the join.
FILTER_BITS = 24
_LETTERS = words.alphabet()


def item_words(items: DataFrame) -> DataFrame:
    """(item_id, words): the word hashes of each item with at least ``SEED`` words."""

    @F.arrow_udf("array<bigint>")
    def split(column: pa.Array) -> pa.Array:
        found = words.find_words(*words.text_bytes(column), _LETTERS)
        return pa.ListArray.from_arrays(pa.array(found.bounds.astype(np.int32)), pa.array(found.hash.view(np.int64)))

    return items.select("item_id", split(F.col("text")).alias("words")).where(F.size("words") >= SEED).distinct()


def rare_seeds(docs: DataFrame, items: DataFrame) -> DataFrame:
    """(seed, item_id): each item's rare word runs, or all its runs if none is rare.

    ``items`` comes from :func:`item_words`.
    """
    vocabulary = items.select(F.explode("words").alias("word")).distinct()
    wanted = vocabulary.collect()
    counts = count_tokens(docs, [w[0] & 0xFFFFFFFFFFFFFFFF for w in wanted])
    total = docs.select(F.sum(F.length("text") / 6)).first()[0] or 1  # words, near enough for an expected count
    spark = docs.sparkSession
    shares = spark.createDataFrame([(w[0], float(np.log((counts[w[0] & 0xFFFFFFFFFFFFFFFF] + 1) / total))) for w in wanted],
                                   "word long, log_share double")

    @F.arrow_udf("array<bigint>")
    def runs(column: pa.Array) -> pa.Array:
        hashes = column.flatten().to_numpy().view(np.uint64)
        bounds = np.concatenate([[0], np.cumsum(column.value_lengths().to_numpy())])
        seeds, ends = words.shingles(words.Words(None, None, hashes, bounds), SEED)
        return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(seeds.view(np.int64)))

    seeds = items.select("item_id", "words", F.posexplode(runs(F.col("words"))).alias("at", "seed"))
    each = seeds.select("item_id", "seed", F.explode(F.slice("words", F.col("at") + 1, SEED)).alias("word"), "at")
    judged = (each.join(bounded_broadcast(shares), "word").groupBy("item_id", "at", "seed")
              .agg((F.sum("log_share") + np.log(total)).alias("log_chance")))
    rarest = judged.groupBy("item_id").agg(F.min("log_chance").alias("least"))
    limit = float(np.log(CHANCE))
    rare = (F.col("log_chance") <= limit) | (F.col("least") > limit)
    return judged.join(rarest, "item_id").where(rare).select("seed", "item_id").distinct()


def passages(docs: DataFrame, seeds: np.ndarray, reach: int) -> DataFrame:
    """(doc_id, first_word, words, seeds) for each stretch of a text around words runs that may be seeds.

    ``seeds`` is the filter table; stretches go ``reach`` words beyond the first and last run.
    """

    def stretches(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = words.find_words(*words.text_bytes(batch.column(1)), _LETTERS)
        runs, bounds = words.shingles(found, SEED)
        hits = np.flatnonzero(seeds[(runs >> np.uint64(64 - FILTER_BITS)).astype(np.int64)])
        text = np.searchsorted(bounds, hits, "right") - 1
        at = hits - bounds[text] + found.bounds[text]
        new = np.flatnonzero((np.diff(text, prepend=-1) != 0) | (np.diff(at, prepend=0) > reach))
        last = np.append(new[1:], len(hits)) - 1 if len(new) else new
        start = np.maximum(at[new] - reach, found.bounds[text[new]])
        end = np.minimum(at[last] + SEED + reach, found.bounds[text[new] + 1])
        cut = lambda values, a, b: pa.array([values[i:j].view(np.int64) for i, j in zip(a, b)], pa.list_(pa.int64()))
        return pa.RecordBatch.from_arrays(
            [batch.column(0).take(pa.array(text[new])), pa.array(start - found.bounds[text[new]]),
             cut(found.hash, start, end), cut(runs[hits], new, last + 1)], ["doc_id", "first_word", "words", "seeds"])

    def find(batches):
        for batch in batches:
            for a, b in words.slices(batch.column(1)):
                yield stretches(batch.slice(a, b - a))

    return (docs.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(find, "doc_id long, first_word long, words array<long>, seeds array<long>"))


def align(passage: list[np.ndarray], item: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Best local alignment of each passage with its item: score, and where in the passage it ends."""
    wide, long = max(map(len, passage)), max(map(len, item))
    across, down = np.zeros((len(passage), wide), np.int64), np.zeros((len(item), long), np.int64)
    inside, used = np.zeros(across.shape, bool), np.zeros(down.shape, bool)
    for k, (p, i) in enumerate(zip(passage, item)):
        across[k, : len(p)], inside[k, : len(p)] = p, True
        down[k, : len(i)], used[k, : len(i)] = i, True
    slope = np.arange(wide, dtype=np.int32)
    row = np.zeros((len(passage), wide + 1), np.int32)
    best, end = np.zeros(len(passage), np.int32), np.zeros(len(passage), np.int64)
    for j in range(long):
        equal = (across == down[:, j : j + 1]) & inside & used[:, j : j + 1]
        step = np.maximum(row[:, :-1] + np.where(equal, 1, -1), row[:, 1:] - 1)
        np.maximum(step, 0, out=step)
        row[:, 1:] = np.maximum.accumulate(step + slope, axis=1) - slope  # words missing from the item
        top = row[:, 1:].max(axis=1)
        better = top > best
        end[better] = row[better, 1:].argmax(axis=1)
        best = np.maximum(best, top)
    return best, end


def _score(batches):
    for batch in batches:
        table = pa.Table.from_batches([batch])
        length = batch.column("words").value_lengths().to_numpy()
        score, end = np.zeros(len(length)), np.zeros(len(length), np.int64)
        order, room = np.argsort(length), 1 << 21  # cells of one step: passages of like length together
        while len(order):
            n = max(1, int(np.searchsorted(np.arange(1, len(order) + 1) * length[order], room)))
            now, order = order[:n], order[n:]
            part = table.take(pa.array(now))
            arrays = [[np.array(x, np.int64) for x in part.column(c).to_pylist()] for c in ("words", "item")]
            points, end[now] = align(*arrays)
            score[now] = points / [len(i) for i in arrays[1]]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("item_id"), pa.array(score),
                                          pa.array(batch.column("first_word").to_numpy() + end)],
                                         ["doc_id", "item_id", "score", "last_word"])


def find_leaks(docs: DataFrame, benchmark: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """(doc_id, item_id, score, last_word) for each document that contains a benchmark item.

    ``score`` is the best alignment score over the item's number of words (1:
    verbatim) and at least ``threshold``; ``last_word`` is the number of the word
    where that passage ends. Items of fewer than three words are too short to
    tell from chance and match nothing; null texts are empty. Repeated rows give
    one result; a document without an id is reported with a null one.
    """
    spark = docs.sparkSession
    work_root(spark)
    items = item_words(benchmark).checkpoint()
    reach = items.agg(F.max(F.size("words"))).first()[0]
    if not reach:
        return spark.createDataFrame([], "doc_id long, item_id long, score double, last_word long")
    seeds = rare_seeds(docs, items).checkpoint()
    table = np.zeros(1 << FILTER_BITS, bool)
    slots = seeds.select(F.shiftrightunsigned("seed", 64 - FILTER_BITS)).distinct()
    table[[r[0] for r in slots.toLocalIterator()]] = True
    found = passages(docs, table, reach).withColumn("passage", F.xxhash64("doc_id", "first_word", "words")).checkpoint()
    pairs = (found.select("passage", F.explode("seeds").alias("seed")).join(bounded_broadcast(seeds), "seed")
             .select("passage", "item_id").distinct())
    both = (found.select("passage", "doc_id", "first_word", "words").distinct().join(pairs, "passage")
            .join(bounded_broadcast(items.withColumnRenamed("words", "item")), "item_id"))
    scored = (both.select("doc_id", "item_id", "first_word", "words", "item")
              .mapInArrow(_score, "doc_id long, item_id long, score double, last_word long"))
    return (scored.where(F.col("score") >= threshold).groupBy("doc_id", "item_id")
            .agg(F.max(F.struct("score", "last_word")).alias("best")).select("doc_id", "item_id", "best.*"))


def without_leaks(docs: DataFrame, benchmark: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without those that contain a benchmark item; rows without an id stay."""
    leaks = find_leaks(docs, benchmark, threshold).select("doc_id").distinct().checkpoint()
    return docs.join(bounded_broadcast(leaks, 1_000_000), "doc_id", "left_anti").select(docs.columns)
