"""Pack documents into fixed-length training sequences by best fit, keeping apart what should not meet.

A sequence holds no two documents from one source and no two near-duplicates.
Open sequences are ordered by the room they have left and carry one bitmap of
the sources and duplicate clusters they hold. A document looks for the least
sufficient room and goes on to the next larger until a sequence has none of its
bits; only if there is none is a new sequence opened.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chillwatch.llm import text as words

CAPACITY = 2048
# Documents packed together; groups are dealt by hash, so that each is a like mixture of the corpus.
GROUP = 8192
_LETTERS = words.alphabet(any_but_space=True)

PIECES = "array<struct<doc_id:bigint,start:bigint,length:bigint>>"


def token_length(text: Column) -> Column:
    """Words between white space, and one for the end."""

    @F.arrow_udf("bigint")
    @words.in_slices
    def count(column: pa.Array) -> pa.Array:
        return pa.array(np.diff(words.find_words(*words.text_bytes(column), _LETTERS).bounds) + 1)

    return count(text)


class Sequences:
    """Open sequences by room left."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.pieces, self.held = [], []  # of each sequence: its pieces, and the bitmap of what it holds
        self.by_room, self.rooms = defaultdict(list), 0  # rooms: bitmap of the room sizes in use

    def place(self, piece: tuple, length: int, bits: int) -> None:
        """Put a piece where it leaves the least room among the sequences that hold none of its bits."""
        rooms = self.rooms >> length
        room = length
        while rooms:
            step = (rooms & -rooms).bit_length() - 1
            room += step
            for at, number in enumerate(self.by_room[room]):
                if not self.held[number] & bits:
                    self._take(room, at)
                    return self._put(number, piece, room - length, bits)
            rooms >>= step + 1
            room += 1
        self.pieces.append([])
        self.held.append(0)
        self._put(len(self.pieces) - 1, piece, self.capacity - length, bits)

    def _take(self, room: int, at: int) -> None:
        same = self.by_room[room]
        same[at] = same[-1]
        same.pop()
        if not same:
            self.rooms &= ~(1 << room)

    def _put(self, number: int, piece: tuple, room: int, bits: int) -> None:
        self.pieces[number].append(piece)
        self.held[number] |= bits
        self.by_room[room].append(number)
        self.rooms |= 1 << room


def pack_group(rows: list[tuple], capacity: int) -> list[list[tuple]]:
    """Sequences of (id, start, length) for rows (id, length, source, cluster), longest remainder first.

    Full stretches of a long document are sequences of their own; its remainder is packed.
    """
    full = [[(i, a, capacity)] for i, length, _, _ in rows for a in range(0, length - capacity + 1, capacity)]
    seen = Counter(cluster for _, _, _, cluster in rows)
    bit, sequences = {}, Sequences(capacity)
    order = sorted(rows, key=lambda r: (-(r[1] % capacity), r[0] is None, r[0] or 0, r[2] or "", r[3] or 0))
    for i, length, source, cluster in order:
        rest = length % capacity
        if not rest:
            continue
        keys = {("cluster", cluster)} if cluster is not None and seen[cluster] > 1 else set()
        if source is not None:
            keys.add(("source", source))
        bits = 0
        for key in keys:
            bits |= 1 << bit.setdefault(key, len(bit))
        sequences.place((i, length - rest, rest), rest, bits)
    return full + sequences.pieces


def pack(docs: DataFrame, classes: DataFrame | None = None, capacity: int = CAPACITY, group: int = GROUP) -> DataFrame:
    """One row per sequence: sequence_id, n_tokens, doc_ids and pieces (doc_id, start, length).

    ``docs`` has doc_id, text and source. A document takes its words plus one
    token for its end, so an empty or null text takes one. Documents longer than
    ``capacity`` are cut into full sequences and a remainder. Every row is packed,
    repeated ones too (they never share a sequence); a null source conflicts
    with none. Groups of about ``group`` documents are packed on their own.

    ``classes`` (doc_id, class_id) says which documents are near-duplicates of
    each other; leave it out where none are left. An id in several classes
    counts for the least, and rows without an id for none.
    """
    measured = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
                           F.xxhash64("doc_id", "text").alias("key"), token_length(F.col("text")).alias("length"))
    if classes is None:
        measured = measured.withColumn("cluster", F.lit(None).cast("long"))
    else:
        measured = measured.join(classes.groupBy("doc_id").agg(F.min("class_id").alias("cluster")), "doc_id", "left")
    groups = max(1, -(-docs.count() // group))
    dealt = measured.select(F.pmod("key", F.lit(groups)).alias("group"), "doc_id", "length", "source", "cluster")

    def fill(table: pa.Table) -> pa.Table:
        if not table.num_rows:
            return table
        number = table.column("group")[0].as_py()
        columns = [table.column(c).to_pylist() for c in ("doc_id", "length", "source", "cluster")]
        made = pack_group(list(zip(*columns)), capacity)
        pieces = [[dict(zip(("doc_id", "start", "length"), p)) for p in s] for s in made]
        kind = pa.list_(pa.struct([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64())]))
        return pa.table({"sequence_id": pa.array([number << 32 | k for k in range(len(made))], pa.int64()),
                         "n_tokens": pa.array([sum(p[2] for p in s) for s in made], pa.int64()),
                         "doc_ids": pa.array([[p[0] for p in s] for s in made], pa.list_(pa.int64())),
                         "pieces": pa.array(pieces, kind)})

    return dealt.groupBy("group").applyInArrow(
        fill, f"sequence_id long, n_tokens long, doc_ids array<long>, pieces {PIECES}")
