"""Turn alignment against a search through all repairs."""

from __future__ import annotations

import heapq
import random
import re

import pytest

from chillwatch.llm import turn_alignment


def cheapest(turns):
    """Cheapest first through all edits, one turn at a time; of all whole repairs of the least cost the least audit."""
    heap, found = [(0, "", 0, "")], []
    while heap and not (found and heap[0][0] > found[0][0]):
        cost, audit, i, roles = heapq.heappop(heap)
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            found.append((cost, audit))
        if len(roles) > len(turns) + 2 or not re.fullmatch("s?(ua)*u?", roles):
            continue
        for role in "ua":
            heapq.heappush(heap, (cost + 5, audit + "I", i, roles + role))
        if i < len(turns):
            initial, must_go, extra = turns[i]
            heapq.heappush(heap, (cost + 2, audit + "D", i + 1, roles))
            if not must_go:
                heapq.heappush(heap, (cost + extra, audit + "K", i + 1, roles + initial))
                for role in "ua":
                    heapq.heappush(heap, (cost + extra + 1, audit + "R", i + 1, roles + role))
    return min(found)


@pytest.mark.parametrize("block", [1, 2, 3, 48])
def test_all_repairs(monkeypatch, block):
    monkeypatch.setattr(turn_alignment, "BLOCK", block)
    rng = random.Random(block)
    for _ in range(600):
        turns = [(rng.choice("ssuuuaaax"), rng.random() < 0.2, rng.choice([0, 0, 5])) for _ in range(rng.randint(0, 6))]
        assert turn_alignment.repair(turns) == cheapest(turns), turns


def test_long_rows_give_the_same_in_blocks(monkeypatch):
    rng = random.Random(3)
    turns = [(rng.choice("suax"), rng.random() < 0.1, rng.choice([0, 0, 0, 5])) for _ in range(150)]
    found = turn_alignment.repair(turns)
    monkeypatch.setattr(turn_alignment, "BLOCK", 1000)
    assert turn_alignment.repair(turns) == found
