"""Cheapest repair of a row of turns to the pattern: nothing, or user-assistant pairs with an optional system turn before.

Wagner-Fischer alignment of the turns with the pattern at every feasible
length. All lengths end alike, so one matrix, filled from the end, serves them
all. Only cells near enough to the diagonal to beat the cost at hand are
filled (Ukkonen's band). Of equally cheap repairs the one with the least audit
is taken. Long rows are aligned in blocks joined by what the pattern has left
(nothing, an odd or an even number of turns), which gives the same result.
"""

from __future__ import annotations

import math

DELETE, INSERT, REROLE, LEFT_TRUNCATED = 2, 5, 1, 5
BLOCK = 48
# What the pattern has left at the end of a block: nothing, an odd number of turns, an even one.
NOTHING, ODD, EVEN = 0, 1, 2

# A turn as (initial of its role, whether it has to go, extra cost if it stays).
Turn = tuple[str, bool, int]


def _matrix(turns: list[Turn], left: int, last: bool, bound: int) -> list[dict[int, int]]:
    """Costs of aligning ``turns[i:]`` with the next ``m`` turns of a pattern that then has ``left`` more; in the band only."""
    n = len(turns)
    rows = [{m: INSERT * m for m in range(bound // INSERT + 1 if last else 1)}]
    for i in range(n - 1, -1, -1):
        initial, must_go, extra = turns[i]
        below, row = rows[-1], {}
        for m in range(max(0, n - i - bound // DELETE), n - i + bound // INSERT + 1):
            cost = below.get(m, math.inf) + DELETE
            if m:
                cost = min(cost, row.get(m - 1, math.inf) + INSERT)
                if not must_go:
                    wanted = "a" if (m + left) % 2 else "u"
                    cost = min(cost, below.get(m - 1, math.inf) + extra + (0 if initial == wanted else REROLE))
            if cost <= bound:
                row[m] = cost
        rows.append(row)
    return rows[::-1]


def _audit(turns: list[Turn], left: int, costs: list[dict[int, int]], m: int) -> str:
    """The least audit among the cheapest alignments from the first turn with ``m`` turns of the pattern."""
    audit, i = [], 0
    while i < len(turns) or m:
        here = costs[i][m]
        if i < len(turns) and costs[i + 1].get(m, math.inf) + DELETE == here:
            audit.append("D")
            i += 1
        elif m and costs[i].get(m - 1, math.inf) + INSERT == here:
            audit.append("I")
            m -= 1
        else:
            audit.append("K" if turns[i][0] == ("a" if (m + left) % 2 else "u") else "R")
            i, m = i + 1, m - 1
    return "".join(audit)


def align(turns: list[Turn], after: dict[int, float]) -> dict[int, tuple[float, str, int]]:
    """Cost of everything from here on, this block's audit and what is left after it, by what the pattern has left before it.

    ``after`` holds the cost of all that follows, by what is left then; it is empty for the last block.
    """
    last, after = not after, after or {NOTHING: 0}
    least, bound = min(after.values()), 2 * INSERT
    while True:
        found: dict[int, tuple[float, str, int]] = {}
        for left, cost in after.items():
            if cost == math.inf:
                continue
            costs = _matrix(turns, left, last, bound)
            for m, own in costs[0].items():
                before = (ODD if (m + left) % 2 else EVEN) if m + left else NOTHING
                best = found.get(before, (math.inf, "", 0))
                if before and own + cost <= best[0]:
                    audit = _audit(turns, left, costs, m)
                    if own + cost < best[0] or audit < best[1]:
                        found[before] = (own + cost, audit, left)
        incumbent = max(found.get(before, (math.inf,))[0] for before in (ODD, EVEN))
        if incumbent <= bound + least:  # whatever lies outside the band costs more
            break
        bound = 2 * bound if incumbent == math.inf else int(incumbent - least)
    if NOTHING in after:
        found[NOTHING] = (DELETE * len(turns) + after[NOTHING], "D" * len(turns), NOTHING)
    return found


def repair(turns: list[Turn]) -> tuple[int, str]:
    """Cost and audit of the cheapest repair: K kept, R given the other role, D deleted, I inserted, in order."""
    starts = range(0, len(turns), BLOCK)
    blocks: dict[int, dict[int, tuple[float, str, int]]] = {}
    after: dict[int, float] = {}
    follows = {len(turns): after}
    for start in reversed(starts or [0]):
        blocks[start] = align(turns[start : start + BLOCK], after)
        after = follows[start] = {left: found[0] for left, found in blocks[start].items()}

    def following(start: int, left: int) -> str:
        parts = []
        while start in blocks:
            _, audit, left = blocks[start][left]
            parts.append(audit)
            start += BLOCK
        return "".join(parts)

    cost, left = min((after[left], left) for left in (NOTHING, EVEN))
    best = min((after[k], following(0, k)) for k in (NOTHING, EVEN) if after[k] == cost)
    # A kept system turn in front: all before it goes, an even number of turns follows.
    for i, (initial, must_go, extra) in enumerate(turns):
        if DELETE * i > best[0]:
            break
        end = min(i // BLOCK * BLOCK + BLOCK, len(turns))
        if initial != "s" or must_go or DELETE * i + extra + min(follows[end].values(), default=0) > best[0]:
            continue
        rest, audit, left = align(turns[i + 1 : end], follows[end])[EVEN]
        if DELETE * i + extra + rest <= best[0]:
            best = min(best, (DELETE * i + extra + rest, "D" * i + "K" + audit + following(end, left)))
    return int(best[0]), best[1]
