"""Repair of conversations: an optional system turn, then user and assistant in turns.

Blank and repeated turns have to go; others may be kept, given the other role
or deleted, and missing turns may be inserted. The cheapest repair is found by
aligning the turns with every feasible length of the pattern (see
:mod:`chillwatch.llm.turn_alignment`).

Turns are ordered and their faults found by shuffles that split a long
conversation over tasks. The alignment sees one letter per turn, as many as
the audit that it returns, never the texts. These pass by once in order, one
turn at a time, while the audit is applied.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from chillwatch.llm.turn_alignment import LEFT_TRUNCATED, repair
from chillwatch.session import work_root

COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
_INITIALS = "-sua"
_ORDER = ["conv_id", "turn", "role", "text_hash", "copy"]


def _clean(turns: DataFrame) -> DataFrame:
    """The four columns that count; null roles and texts read as empty."""
    return turns.select("conv_id", "turn", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")]).withColumn(
        "text_hash", F.xxhash64("text"))


def _sorted(rows: DataFrame, columns: list[str]) -> DataFrame:
    return rows.sortWithinPartitions(*[F.asc_nulls_first(c) for c in columns])


def _letters(turns: DataFrame) -> DataFrame:
    """One letter per turn of each conversation, in order: which role (system, user, assistant, other) and first fault."""
    blank = ~F.regexp_like("text", F.lit(r"[^\x20\x09-\x0D]"))
    ended = F.regexp_like("text", F.lit(r"[.!?][\x20\x09-\x0D]*\z"))
    same = Window.partitionBy("conv_id", "role", "text_hash").orderBy(F.asc_nulls_first("turn"))
    initial = F.greatest(F.instr(F.lit(_INITIALS), F.substring("role", 1, 1)), F.lit(1)) - 1
    fault = F.when(F.col("blank"), 1).when(F.col("copy") > 1, 2).when(~F.col("ended"), 3).otherwise(0)
    marked = (turns.select("conv_id", "turn", "role", "text_hash", blank.alias("blank"), ended.alias("ended"))
              .withColumn("copy", F.row_number().over(same))
              .select(*_ORDER, F.char(65 + F.when(F.col("role") == "", 0).otherwise(initial) * 4 + fault).alias("letter")))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = 0
        for batch in batches:
            runs = pc.run_end_encode(batch.column(0))
            text, ends = "".join(batch.column(1).to_pylist()), runs.run_ends.to_pylist()
            parts = [text[a:b] for a, b in zip([0, *ends], ends)]
            yield pa.RecordBatch.from_arrays([runs.values, pa.array(range(number, number + len(parts)), pa.int64()),
                                              pa.array(parts, pa.string())], ["conv_id", "number", "letters"])
            number += len(parts)

    kind = turns.schema["conv_id"].dataType.simpleString()
    ranged = _sorted(marked.repartitionByRange(*[F.asc_nulls_first(c) for c in _ORDER]), _ORDER).select("conv_id", "letter")
    runs = ranged.mapInArrow(join, f"conv_id {kind}, number long, letters string").withColumn("part", F.spark_partition_id())
    in_order = F.array_sort(F.collect_list(F.struct("part", "number", "letters")))
    return runs.groupBy("conv_id").agg(F.array_join(F.transform(in_order, lambda r: r["letters"]), "").alias("letters"))


@lru_cache(1 << 14)
def _audit(letters: str) -> tuple[int, int, int, int, int, str]:
    """Blank, duplicate and truncated turns, neighbours in no legal order, cost and audit."""
    codes = [divmod(ord(c) - 65, 4) for c in letters]
    initials = "".join(_INITIALS[initial] for initial, _ in codes)
    faults = [fault for _, fault in codes]
    illegal = sum(initials[k : k + 2] not in ("su", "ua", "au") for k in range(len(codes) - 1))
    turns = [(initial, fault in (1, 2), LEFT_TRUNCATED * (fault == 3)) for initial, fault in zip(initials, faults)]
    return faults.count(1), faults.count(2), faults.count(3), illegal, *repair(turns)


def _audits(letters: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([_audit(x) for x in letters], columns=["blank", "duplicate", "truncated", "illegal", "cost", "audit"])


def audit_conversations(turns: DataFrame) -> DataFrame:
    """Faults and cheapest repair of each conversation.

    ``turns`` has ``conv_id, turn, role, text``, taken by turn (nulls first;
    turns of one number by role, then a hash of their text). Each turn counts
    for its first fault: ``blank`` (nothing but white space), ``duplicate``
    (role and text seen earlier), ``truncated`` (no ``.``, ``!`` or ``?`` at
    the end). ``illegal`` counts neighbours other than system-user,
    user-assistant and assistant-user, ``gaps`` the numbers missing between
    first and last turn. ``audit`` has a letter for each edit: Kept, Rerole,
    Delete, Insert. Null roles and texts read as empty, null ids form one
    conversation, an empty table gives no rows, and other columns are ignored.
    """
    turns = _clean(turns)
    gaps = turns.groupBy("conv_id").agg(F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0))
                                        .cast("long").alias("gaps"))
    audited = F.pandas_udf(_audits, "blank long, duplicate long, truncated long, illegal long, cost long, audit string")
    audits = _letters(turns).select("conv_id", audited("letters").alias("found"))
    same = F.col("a.conv_id").eqNullSafe(F.col("g.conv_id"))
    return audits.alias("a").join(gaps.alias("g"), same).select("a.conv_id", "g.gaps", "a.found.*")


def _repaired(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Apply each conversation's audit, which comes before its turns: (conversation, position, role, text)."""
    conv_id, audit, at, placed, system = None, "", 0, 0, 0

    def inserted():
        nonlocal at, placed
        while audit[at : at + 1] == "I":
            yield conv_id, placed, wanted(), ""
            at, placed = at + 1, placed + 1

    def wanted():
        return "assistant" if (placed - system) % 2 else "user"

    for next_id, new_audit, role, text in rows:
        if new_audit is not None:
            yield from inserted()
            conv_id, audit, at, placed = next_id, new_audit, 0, 0
            system = (len(audit) - audit.count("D")) % 2
            continue
        yield from inserted()
        edit = audit[at]
        at += 1
        if edit != "D":
            yield conv_id, placed, role if edit == "K" else wanted(), text
            placed += 1
    yield from inserted()


def repaired_turns(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns after repair: ``conv_id``, ``position`` from 0, ``role``, ``text``.

    The turns of a conversation come together and in order.
    """
    kind = turns.schema["conv_id"].dataType
    columns = ["conv_id", "turn", "role", "text_hash", "audit", "text"]
    both = _clean(turns).withColumn("audit", F.lit(None).cast("string")).select(F.lit(1).alias("after"), *columns).unionByName(
        audits.select(F.lit(0).alias("after"), "conv_id", "audit"), allowMissingColumns=True)
    together = _sorted(both.repartition("conv_id"), ["conv_id", "after", "turn", "role", "text_hash"])

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*[c.to_pylist() for c in batch.columns]))
        yield from _in_batches(_repaired(rows), schema)

    schema = pa.schema([("conv_id", to_arrow_type(kind)), ("position", pa.int64()), ("role", pa.string()), ("text", pa.string())])
    return together.select("conv_id", "audit", "role", "text").mapInArrow(
        apply, f"conv_id {kind.simpleString()}, position long, role string, text string")



def _in_batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """Rows as batches of about ``size`` letters (or one row)."""
    held, letters = [], 0
    for row in rows:
        held.append(row)
        letters += 50 + sum(len(value) for value in row if isinstance(value, str))
        if letters >= size:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, letters = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def conversation_hashes(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines, joined by line feeds; ``turns`` as :func:`repaired_turns` returns them."""
    kind = turns.schema["conv_id"].dataType
    schema = pa.schema([("conv_id", to_arrow_type(kind)), ("sha256", pa.string())])

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        of, state = None, None
        for batch in batches:
            for conv_id, position, role, text in zip(*[c.to_pylist() for c in batch.columns]):
                if position == 0:
                    if state:
                        yield of, state.hexdigest()
                    of, state = conv_id, hashlib.sha256()
                state.update(f"{chr(10) if position else ''}{role}:{text}".encode())
        if state:
            yield of, state.hexdigest()

    return turns.mapInArrow(lambda batches: _in_batches(hashed(batches), schema), f"conv_id {kind.simpleString()}, sha256 string")


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """:func:`audit_conversations` with ``repaired_sha256``, the hash of the repaired turns.

    ``conversations`` (column ``conv_id``) names the conversations to report,
    also those without any turn: they count nothing and have an empty audit.
    """
    work_root(turns.sparkSession)
    audits = audit_conversations(turns).checkpoint()  # read twice: to apply the audits, and for the report
    hashes = conversation_hashes(repaired_turns(turns, audits))
    ids = (turns if conversations is None else conversations).select("conv_id").distinct()
    same = lambda other: F.col("i.conv_id").eqNullSafe(F.col(f"{other}.conv_id"))
    found = ids.alias("i").join(audits.alias("a"), same("a"), "left").join(hashes.alias("h"), same("h"), "left")
    return found.select("i.conv_id", *[F.coalesce(F.col(f"a.{c}"), F.lit(0)).alias(c) for c in COUNTS],
                        F.coalesce("a.audit", F.lit("")).alias("audit"),
                        F.coalesce("h.sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
