"""Conversation repair against a plain Python reading. All chat turns here are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re

from chillwatch.llm import conversations
from chillwatch.llm.turn_alignment import repair

SCHEMA = "conv_id long, turn long, role string, text string, audit string"


def plain(rows):
    """What the report says about the turns of one conversation, in order."""
    seen, turns, faults, out = set(), [], [0, 0, 0, 0], []
    for _, role, text in rows:
        shown = re.sub(r"[ \t-\r]+\Z", "", text)
        fault = 1 if not shown.strip(" \t\n\v\f\r") else 2 if (role, text) in seen else 3 if shown[-1] not in ".!?" else 0
        seen.add((role, text))
        faults[fault] += 1
        turns.append((role[:1] if role[:1] and role[0] in "sua" else "-", fault in (1, 2), 5 * (fault == 3)))
    initials = "".join(t[0] for t in turns)
    illegal = sum(initials[k : k + 2] not in ("su", "ua", "au") for k in range(len(turns) - 1))
    cost, audit = repair(turns)
    numbers = [t for t, _, _ in rows if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    rest, system = iter(rows), (len(audit) - audit.count("D")) % 2
    for edit in audit:
        role, text = next(rest)[1:] if edit != "I" else ("", "")
        if edit != "D":
            out.append(f"{role if edit == 'K' else 'assistant' if (len(out) - system) % 2 else 'user'}:{text}")
    return (gaps, *faults[1:], illegal, cost, audit, hashlib.sha256("\n".join(out).encode()).hexdigest())


def test_report_matches_a_plain_reading(spark):
    rng = random.Random(7)
    rows = {}
    for conv_id in [*range(150), None]:
        turns = rng.sample(range(12), rng.randint(1, 8)) if conv_id != 3 else range(400)
        rows[conv_id] = [(t, rng.choice(["system", "user", "user", "assistant", "assistant", "tool", ""]),
                          rng.choice(["", " \t", "Hi.", "Well?\n", "No end", "A\nb!  ", "é…", f"{t}."])) for t in sorted(turns)]
    rows[5] = [(None, "user", "No number."), *rows[5]]
    rows[6] = [row for row in rows[6] for _ in range(2)]
    table = [(conv_id, *turn, "x") for conv_id, turns in rows.items() for turn in turns]
    rng.shuffle(table)
    empty = [(999, None, None, None, None)]
    df = spark.createDataFrame(table, SCHEMA).repartition(6)
    found = conversations.repair_report(df, spark.createDataFrame(table + empty, SCHEMA)).collect()
    got = {r[0]: tuple(r[1:]) for r in found}
    assert len(found) == len(rows) + 1 and got.pop(999) == (0,) * 6 + ("", hashlib.sha256(b"").hexdigest())
    assert got == {conv_id: plain(turns) for conv_id, turns in rows.items()}


def test_nulls_and_empty_tables(spark):
    rows = [(1, None, None, None, None), (1, 0, "user", "Hello.", None)]
    found = conversations.repair_report(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [tuple(r)[:8] for r in found] == [(1, 0, 1, 0, 0, 1, 4, "DD")]
    assert conversations.repair_report(spark.createDataFrame([], SCHEMA)).count() == 0
