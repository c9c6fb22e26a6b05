"""Classes of near-duplicate texts by the Jaccard similarity of their word shingles.

1. Texts of the same words are one *form*; a form's MinHash values are banded,
   and forms that share a band key are candidates.
2. Candidates are compared on further MinHash values, a few at a time. A pair is
   dropped as soon as the posterior probability that its similarity reaches the
   threshold, given the matches so far, falls below a tolerance.
3. What is left ties forms into groups, within which all pairs are compared by
   their exact shingle sets.

Large buckets and groups are cut into parts, and a task sees two parts at a
time. Tasks report per form how many documents it is linked to and one link to
the rest of its class, never all pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chillwatch.llm import text as words
from chillwatch.llm.components import components
from chillwatch.llm.minhash import band_keys, minhashes
from chillwatch.operators.joins import bounded_broadcast
from chillwatch.session import work_root

SHINGLE, THRESHOLD = 5, 0.8
# A pair at the threshold shares none of 24 bands of 4 values in 3 of a million cases.
BANDS, ROWS = 24, 4
# MinHash values for the step-by-step comparison, how many a step adds, and the tolerance.
MARKS, STEP, TOLERANCE = 64, 8, 1e-5
# Forms in one part of a large bucket or group.
PART = 512
_LETTERS = words.alphabet()


def needed_matches(threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> list[int]:
    """After 8, 16, ... compared values: the fewest matches with which a pair stays.

    With a uniform prior, the probability that the similarity is at least t
    after m matches in n is that of at most m successes in n + 1 trials of chance t.
    """
    out = []
    for n in range(STEP, MARKS + 1, STEP):
        below = np.cumsum([comb(n + 1, i) * threshold**i * (1 - threshold) ** (n + 1 - i) for i in range(n + 1)])
        out.append(int(np.argmax(below >= tolerance)))
    return out


def _form_keys(found: words.Words, data: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    """128-bit key of each text's words in order; of the bytes for a text without words."""
    keys = []
    for i, (a, b) in enumerate(zip(found.bounds[:-1].tolist(), found.bounds[1:].tolist())):
        held = found.hash[a:b].tobytes() if b > a else b"-" + data[offsets[i] : offsets[i + 1]].tobytes()
        keys.append(hashlib.blake2b(held, digest_size=16).digest())
    return keys


def sketch(text: Column) -> Column:
    """``form``, ``bands`` (empty for a text without words) and ``marks`` of each text."""

    @F.arrow_udf("struct<form:binary,bands:array<bigint>,marks:binary>")
    @words.in_slices
    def make(column: pa.Array) -> pa.Array:
        data, offsets = words.text_bytes(column)
        found = words.find_words(data, offsets, _LETTERS)
        members, bounds = words.shingles(found, SHINGLE)
        values = minhashes(members, bounds, BANDS * ROWS + MARKS)
        keys = band_keys(values[:, : BANDS * ROWS], ROWS).view(np.int64)
        used = np.diff(bounds) > 0
        ends = np.concatenate([[0], np.cumsum(used * BANDS)]).astype(np.int32)
        marks = values[:, BANDS * ROWS :].astype(np.uint8)
        return pa.StructArray.from_arrays(
            [pa.array(_form_keys(found, data, offsets), pa.binary()),
             pa.ListArray.from_arrays(pa.array(ends), pa.array(keys[used].ravel())),
             pa.array([m.tobytes() for m in marks], pa.binary())], ["form", "bands", "marks"])

    return make(text)


def in_parts(members: DataFrame, group: str, size: str, node: str = "node") -> DataFrame:
    """Deal each group's rows into blocks of at most two parts; any two rows of a group meet in one block.

    Adds ``part`` and the block's ``low`` and ``high`` part. ``size`` is the
    column with the group's number of rows.
    """
    parts = F.ceil(F.col(size) / PART).cast("int")
    other = F.explode(F.sequence(F.lit(0), parts - 1))
    return (members.withColumn("part", F.pmod(F.xxhash64(node), parts).cast("int")).withColumn("other", other)
            .withColumn("low", F.least("part", "other")).withColumn("high", F.greatest("part", "other")).drop("other")
            .repartition(group, "low", "high").sortWithinPartitions(group, "low", "high"))


def each_block(batches: Iterator[pa.RecordBatch], work: Callable, keys: int = 3) -> Iterator[pa.RecordBatch]:
    """Call ``work`` with the rows of each block: runs of equal values in the first ``keys`` columns."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch] if rest is None else [rest, batch]).combine_chunks()
        if not table.num_rows:
            continue
        change = np.zeros(table.num_rows, bool)
        for k in range(keys):
            column = table.column(k).to_numpy()
            change[1:] |= column[1:] != column[:-1]
        cuts = [0, *np.flatnonzero(change).tolist()]
        rest = table.slice(cuts[-1]).combine_chunks().to_batches()[0]
        out = [work(table.slice(a, b - a)) for a, b in zip(cuts, cuts[1:])]
        if out := [x for x in out if x is not None]:
            yield from pa.concat_tables(out).combine_chunks().to_batches()
    if rest is not None and (out := work(pa.Table.from_batches([rest]))) is not None:
        yield from out.combine_chunks().to_batches()


def _other_part(block: pa.Table) -> np.ndarray | bool:
    """Which pairs of a block are its own: all within one part, else only those across its two parts."""
    low, high = block.column("low")[0].as_py(), block.column("high")[0].as_py()
    part = block.column("part").to_numpy()
    return True if low == high else part[:, None] != part[None, :]


def _roots(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links the first row of its component."""
    root = np.arange(len(linked))
    while True:
        least = np.minimum(root, np.where(linked, root[None, :], len(root)).min(axis=1))
        least = least[least]
        if (least == root).all():
            return root
        root = least


def _compare_marks(needed: list[int]) -> Callable:
    def work(block: pa.Table) -> pa.Table | None:
        n = block.num_rows
        if n < 2:
            return None
        marks = np.frombuffer(b"".join(block.column("marks").to_pylist()), np.uint8).reshape(n, MARKS)
        first, second = np.nonzero(np.triu(np.broadcast_to(_other_part(block), (n, n)), 1))
        matches = np.zeros(len(first), np.int16)
        for step, least in enumerate(needed):
            at = slice(step * STEP, (step + 1) * STEP)
            matches += (marks[first, at] == marks[second, at]).sum(axis=1, dtype=np.int16)
            stay = matches >= least
            first, second, matches = first[stay], second[stay], matches[stay]
        if not len(first):
            return None
        linked = np.zeros((n, n), bool)
        linked[first, second] = linked[second, first] = True
        root, node = _roots(linked), block.column("node").to_numpy()
        moved = np.flatnonzero(root != np.arange(n))
        return pa.table({"a": node[moved], "b": node[root[moved]]})

    return work


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all pairwise intersections of arrays of distinct values."""
    n = len(sets)
    values, member = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(n), [len(s) for s in sets])
    shared = np.bincount(member, minlength=len(values)) > 1
    column = np.cumsum(shared) - 1
    keep = shared[member]
    owner, member = owner[keep], column[member[keep]]
    out = np.zeros((n, n), np.float32)
    order = np.argsort(member, kind="stable")
    owner, member = owner[order], member[order]
    width = max(1, (1 << 22) // n)  # columns at a time
    for a in range(0, int(shared.sum()), width):
        i, j = np.searchsorted(member, (a, a + width))
        part = np.zeros((n, width), np.float32)
        part[owner[i:j], member[i:j] - a] = 1
        out += part @ part.T
    return out


def _compare_sets(threshold: float) -> Callable:
    def work(block: pa.Table) -> pa.Table:
        n, node = block.num_rows, block.column("node").to_numpy()
        sets = [np.frombuffer(s, np.uint64) for s in block.column("members").to_pylist()]
        size = np.array([len(s) for s in sets])
        shared = overlaps(sets)
        linked = shared / np.maximum(size[:, None] + size[None, :] - shared.astype(np.float64), 1) >= threshold
        linked &= _other_part(block)
        np.fill_diagonal(linked, False)
        copies = block.column("copies").to_numpy()
        return pa.table({"a": node, "b": node[_roots(linked)], "links": (linked * copies[None, :]).sum(axis=1)})

    return work


def shingle_sets(text: Column) -> Column:
    """The distinct shingle hashes of each text, as bytes."""

    @F.arrow_udf("binary")
    @words.in_slices
    def make(column: pa.Array) -> pa.Array:
        found = words.find_words(*words.text_bytes(column), _LETTERS)
        members, bounds = words.shingles(found, SHINGLE)
        return pa.array([np.unique(members[a:b]).tobytes() for a, b in zip(bounds[:-1], bounds[1:])], pa.binary())

    return make(text)


def near_duplicates(docs: DataFrame, threshold: float = THRESHOLD, id_column: str = "doc_id") -> DataFrame:
    """(``id_column``, class_id, n_links, n_copies) for every row of ``docs``.

    Two texts are linked if the sets of their five-word shingles have a Jaccard
    similarity of at least ``threshold``; a class is a connected component and
    is named by its least id. ``n_links`` counts the other rows a row is linked
    to, among them the ``n_copies - 1`` with the same words. Words are compared
    without case (A-Z) and punctuation. A text of one to four words has them all
    as its one shingle; texts without words (null reads as empty) are linked
    only to equal ones. Repeated rows are copies. Rows without an id take part,
    and a class of only such rows has a null class_id.
    """
    work_root(docs.sparkSession)
    identity = F.col(f"`{id_column}`").cast("long")
    rows = (docs.select(identity.alias("id"), F.xxhash64("text").alias("text_key"), sketch(F.col("text")).alias("s"))
            .select("id", "text_key", "s.*").checkpoint())
    forms = (rows.groupBy("form").agg(F.count("*").alias("copies"), F.min(F.struct("id", "text_key")).alias("one"),
                                      F.min("id").alias("least_id"), F.first("bands").alias("bands"), F.first("marks").alias("marks"))
             .withColumn("node", F.monotonically_increasing_id()).checkpoint())

    keys = forms.select("node", F.explode("bands").alias("band"))
    shared = keys.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    members = keys.join(shared, "band").join(forms.select("node", "marks"), "node")
    blocks = in_parts(members, "band", "n").select("band", "low", "high", "part", "node", "marks")
    compare = _compare_marks(needed_matches(threshold))
    likely = blocks.mapInArrow(lambda batches: each_block(batches, compare), "a long, b long")
    groups = components(likely).checkpoint()

    sizes = groups.groupBy("component").agg(F.count("*").alias("n"))
    wanted = (groups.join(sizes, "component").join(forms.select("node", "copies", "one"), "node")
              .select("node", "component", "n", "copies", F.col("one.id").alias("id"), F.col("one.text_key").alias("text_key")))
    texts = docs.select(identity.alias("own_id"), F.xxhash64("text").alias("own_key"), "text")
    same = F.col("own_key") == F.col("text_key")
    sets = (texts.join(bounded_broadcast(wanted, 1_000_000), same & F.col("own_id").eqNullSafe(F.col("id")))
            .select("node", "component", "n", "copies", shingle_sets(F.col("text")).alias("members")))
    blocks = in_parts(sets, "component", "n").select("component", "low", "high", "part", "node", "copies", "members")
    exact = _compare_sets(threshold)
    linked = blocks.mapInArrow(lambda batches: each_block(batches, exact), "a long, b long, links long").checkpoint()

    links = linked.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    classes = components(linked.select("a", "b"))
    named = (forms.select("node", "form", "copies", "least_id").join(links, "node", "left").join(classes, "node", "left")
             .withColumn("component", F.coalesce("component", "node")))
    names = named.groupBy("component").agg(F.min("least_id").alias("class_id"))
    found = named.join(names, "component").select("form", "class_id", "copies", F.coalesce("links", F.lit(0)).alias("links"))
    return rows.join(found, "form").select(F.col("id").alias(id_column), "class_id",
                                           (F.col("links") + F.col("copies") - 1).alias("n_links"),
                                           F.col("copies").alias("n_copies"))


def one_of_each(docs: DataFrame, threshold: float = THRESHOLD, id_column: str = "doc_id") -> DataFrame:
    """``docs`` with one document of each near-duplicate class, the one with the least id.

    Of rows that repeat an id within a class one stays. Rows without an id
    can't be told apart and stay.
    """
    found = near_duplicates(docs, threshold, id_column).select(id_column, "class_id").checkpoint()
    gone = found.where(F.col(id_column) != F.col("class_id")).select(id_column).distinct()
    kept = docs.join(bounded_broadcast(gone, 1_000_000), id_column, "left_anti").select(docs.columns)
    repeated = (found.where(F.col(id_column) == F.col("class_id")).groupBy(id_column).count().where("count > 1")
                .select(id_column).checkpoint())
    if repeated.isEmpty():
        return kept
    repeated = bounded_broadcast(repeated, 1_000_000)
    return (kept.join(repeated, id_column, "left_anti").select(docs.columns)
            .unionByName(kept.join(repeated, id_column, "left_semi").select(docs.columns).dropDuplicates([id_column])))
