"""Fingerprints of texts by their Lempel-Ziv phrases.

A text is parsed from left to right into the shortest phrases not seen before
in it, as a dictionary compressor does. Two texts that compress well together
have many phrases in common; a MinHash signature of the phrase set keeps an
estimate of that share in a short string.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chillwatch.llm import text as words
from chillwatch.llm.minhash import minhashes

# Hash functions of a signature; the estimate's standard error is at most 0.045.
FUNCTIONS = 128
_LETTERS = words.alphabet(fold=False)


def phrase_ends(text: bytes) -> list[int]:
    """Where each phrase ends; the last bytes may repeat a phrase and then form none.

    With a phrase all its beginnings are in the dictionary, so the search for
    the next phrase's length starts from the length of the one before.
    """
    known, ends = set(), []
    add, note = known.add, ends.append
    start, n, size = 0, len(text), 1
    while start < n:
        phrase = text[start : start + size]
        if phrase in known:
            while phrase in known:
                size += 1
                if start + size > n:
                    return ends
                phrase = text[start : start + size]
        else:
            while size > 1:
                shorter = phrase[:-1]
                if shorter in known:
                    break
                phrase = shorter
                size -= 1
            size = len(phrase)
        add(phrase)
        start += size
        note(start)
    return ends


def fingerprint(text: Column) -> Column:
    """Signature of each text's phrases, two hex digits per hash function; null reads as empty."""

    @F.arrow_udf("string")
    def make(column: pa.Array) -> pa.Array:
        data, offsets = words.text_bytes(column)
        out, at = [], 0
        while at < len(column):  # texts of about a megabyte at a time
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + (1 << 20), "right")) - 1)
            part = data[offsets[at] : offsets[to]]
            raw, cuts = part.tobytes(), (offsets[at : to + 1] - offsets[at]).tolist()
            ends = [np.array(phrase_ends(raw[a:b]), np.int64) + a for a, b in zip(cuts, cuts[1:])]
            bounds = np.concatenate([[0], np.cumsum([len(e) for e in ends])])
            end = np.concatenate(ends)
            start = np.concatenate([[0], end[:-1]])[: len(end)]
            begins = bounds[:-1][np.diff(bounds) > 0]
            start[begins] = np.array(cuts[:-1])[np.diff(bounds) > 0]
            values = minhashes(words.span_hashes(part, start, end, _LETTERS.code), bounds, FUNCTIONS)
            out += [v.tobytes().hex() for v in values.astype(np.uint8)]
            at = to
        return pa.array(out, pa.string())

    return make(text)


def likeness(first: Column, second: Column) -> Column:
    """Estimated share of common phrases (0 to 1) of the texts behind two fingerprints."""

    @F.arrow_udf("double")
    def compare(a: pa.Array, b: pa.Array) -> pa.Array:
        pair = [words.text_bytes(x)[0].reshape(len(x), FUNCTIONS, 2) for x in (a, b)]
        equal = (pair[0] == pair[1]).all(axis=2).mean(axis=1)
        return pa.array(np.clip((equal * 256 - 1) / 255, 0, 1))  # one in 256 agree by chance

    return compare(first, second)


def in_order(rows: DataFrame, order: str) -> DataFrame:
    """``rows`` dealt into ranges of the whole-number column ``order``, ready for :func:`following`.

    Each range also has a copy (``_guest``) of the first row of the next one, the
    last range with the very first row, so that no task needs more than its range.
    Nulls come first; rows that tie follow the hash of all their columns.
    """
    spark = rows.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    key = F.coalesce(order, F.lit(-(1 << 63)))
    shares = F.array(*[F.lit(k / n) for k in range(1, n)]) if n > 1 else F.array(F.lit(0.5))
    limits = np.unique(np.array(rows.select(F.percentile_approx(key, shares, 10_000)).first()[0] or [0], np.int64))

    @F.arrow_udf("int")
    def range_of(value: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(limits, value.to_numpy(zero_copy_only=False), "right").astype(np.int32))

    dealt = rows.withColumn("_range", range_of(key))
    firsts = sorted(rows.select(order, range_of(key).alias("_range")).groupBy("_range")
                    .agg(F.min(key).alias("first")).collect())
    follows = {first: place for (place, _), (_, first) in zip(firsts, firsts[1:] + firsts[:1])}
    guests = spark.createDataFrame(list(follows.items()) or [(0, -1)], "_first long, _place int")
    copies = (rows.where(key.isin(list(follows))).join(F.broadcast(guests), key == F.col("_first"))
              .drop("_first").withColumnRenamed("_place", "_range").withColumn("_guest", F.lit(True)))
    return (dealt.withColumn("_guest", F.lit(False)).unionByName(copies)
            .withColumn("_tie", F.xxhash64(*rows.columns)).repartitionById(len(limits) + 1, F.col("_range")))


def following(column: str, order: str) -> Column:
    """The value of ``column`` in the next row, for rows from :func:`in_order` (null for the copied rows)."""
    return F.lead(column).over(Window.partitionBy("_range").orderBy("_guest", order, "_tie"))
