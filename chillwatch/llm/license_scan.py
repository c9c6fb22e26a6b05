"""Find licence notices in texts by an exact set-similarity join with templates.

A document is read in overlapping blocks of words, longer ones for longer
templates. A block matches a template when it contains at least the template's threshold share of its distinct
tokens. Tokens are ordered by how often they occur in the whole corpus, rarest
first, so that a matching block must hold one of the template's few first
tokens (prefix filter); what is left on both sides of that token must still
reach the needed overlap (length and positional filters). Only blocks that pass
are compared, and no matching block is missed.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import defaultdict
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chillwatch.llm import text as words

# Least number of words between the starts of two blocks. A block is twice as long, so any span of up to STEP + 1 words lies within one.
STEP = 32
_LETTERS = words.alphabet()


class Template(NamedTuple):
    """``threshold``: share of the distinct tokens a block must hold. ``in_row``: they must also stand in a row."""

    label: str
    text: str
    threshold: float = 0.8
    in_row: bool = False


PHRASES = [Template("mit", "mit license", 1.0, True), Template("apache", "apache license", 1.0, True),
           Template("gpl", "general public license", 1.0, True)]

# Opening words of widespread licence notices.
NOTICES = [
    Template("apache", "Licensed under the Apache License, Version 2.0"),
    Template("mit", "Released under the MIT License", 1.0),
    Template("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    Template("gpl", "This work is licensed under the GNU General Public License, version 3"),
    Template("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the "
                    "GNU General Public License"),
    Template("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    Template("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    Template("cc-by", "Licensed under CC BY 4.0", 1.0, True),
    Template("cc-by-nc", "Licensed under CC BY-NC 4.0", 1.0, True),
    Template("cc-by-sa", "Licensed under CC BY-SA 4.0", 1.0, True),
]

MATCHES = "array<struct<label:string,template:string,containment:double,places:array<bigint>>>"


def _tokens(text: str) -> list[int]:
    column = pa.array([text])
    return words.find_words(*words.text_bytes(column), _LETTERS).hash.tolist()


def count_tokens(docs: DataFrame, tokens: list[int], letters: words.Alphabet = _LETTERS) -> dict[int, int]:
    """How often each of the given word hashes occurs in all texts."""
    wanted = np.sort(np.array(tokens, np.uint64))

    def count(batches):
        total = np.zeros(len(wanted), np.int64)
        for batch in batches:
            for a, b in words.slices(batch.column(0)):
                found = words.find_words(*words.text_bytes(batch.column(0).slice(a, b - a)), letters).hash
                total += np.bincount(lookup(found, wanted)[1], minlength=len(wanted))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(wanted))), pa.array(total)], ["token", "n"])

    rows = docs.select("text").mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n")).collect()
    seen = dict(rows)
    return {int(h): seen.get(i, 0) for i, h in enumerate(wanted)}


def lookup(hashes: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``hashes`` of those that are in the sorted ``wanted``, and their indexes there."""
    low = np.zeros(1 << 16, bool)
    low[(wanted & np.uint64(0xFFFF)).astype(np.int64)] = True
    maybe = np.flatnonzero(low[(hashes & np.uint64(0xFFFF)).astype(np.int64)])
    at = np.minimum(np.searchsorted(wanted, hashes[maybe]), max(len(wanted) - 1, 0))
    same = wanted[at] == hashes[maybe] if len(wanted) else np.zeros(0, bool)
    return maybe[same], at[same]


def block_step(length: int) -> int:
    """Words between the starts of two blocks for a template of ``length`` words: ``STEP``, doubled until the template fits."""
    return STEP << max(0, math.ceil(math.log2(max(length - 1, 1) / STEP)))


class TemplateIndex:
    """Templates with their tokens as ranks in the global frequency order, filed under their prefix tokens."""

    def __init__(self, templates: list[Template], counts: dict[int, int]):
        self.templates = templates
        order = sorted(counts, key=lambda h: (counts[h], h))
        rank = {h: i for i, h in enumerate(order)}
        self.hashes = np.sort(np.array(order, np.uint64))
        self.rank = np.array([rank[int(h)] for h in self.hashes], np.int64)
        self.sequence = [[rank[h] for h in _tokens(t.text)] for t in templates]
        self.ranks = [sorted(set(s)) for s in self.sequence]
        self.needed = [math.ceil(t.threshold * len(r) - 1e-9) for t, r in zip(templates, self.ranks)]
        # By rank of a prefix token: step between the blocks, and number and position of each template that it begins.
        self.prefix = defaultdict(lambda: defaultdict(list))
        for j, (ranks, needed) in enumerate(zip(self.ranks, self.needed)):
            for position, r in enumerate(ranks[: len(ranks) - needed + 1]):
                self.prefix[r][block_step(len(self.sequence[j]))].append((j, position))
        self.first = np.zeros(len(order), bool)
        self.first[list(self.prefix)] = True

    def matches(self, at: np.ndarray, ranks: np.ndarray) -> list[dict]:
        """Matches in one text, given where its template tokens stand and their ranks."""
        found, blocks = {}, {}
        for word, r in zip(at[self.first[ranks]].tolist(), ranks[self.first[ranks]].tolist()):
            for step, number in {(s, max(word // s - back, 0)) for s in self.prefix[r] for back in (0, 1)}:
                if (step, number) not in blocks:
                    a, b = np.searchsorted(at, (number * step, (number + 2) * step))
                    blocks[step, number] = a, b, np.unique(ranks[a:b]).tolist()
                a, b, held = blocks[step, number]
                right = len(held) - bisect_right(held, r)
                for j, position in self.prefix[r][step]:
                    needed, own = self.needed[j], self.ranks[j]
                    if (number, j) in found or len(held) < needed:
                        continue
                    if position + 1 + min(len(own) - position - 1, right) < needed:
                        continue
                    overlap = len(set(own).intersection(held))
                    if overlap >= needed:
                        found[number, j] = self._places(j, at[a:b], ranks[a:b]), overlap / len(own)
        by_template = defaultdict(lambda: [set(), 0.0])
        for (_, j), (places, share) in found.items():
            if places:
                by_template[j][0].update(places)
                by_template[j][1] = max(by_template[j][1], share)
        return [{"label": self.templates[j].label, "template": self.templates[j].text, "containment": share,
                 "places": sorted(places)} for j, (places, share) in sorted(by_template.items())]

    def _places(self, j: int, at: np.ndarray, ranks: np.ndarray) -> list[int]:
        """Where the phrase begins, or the block's first word of the template."""
        if not self.templates[j].in_row:
            return at[np.isin(ranks, self.ranks[j])][:1].tolist()
        sequence = self.sequence[j]
        here = np.flatnonzero(ranks == sequence[0])
        for k, r in enumerate(sequence):
            here = here[here + k < len(at)]
            here = here[(ranks[here + k] == r) & (at[here + k] == at[here] + k)]
        return at[here].tolist()


def scan(index: TemplateIndex, text: Column) -> Column:
    """``n_words`` and ``matches`` (label, template, containment, places: word numbers from 0) of each text."""

    @F.arrow_udf(f"struct<n_words:bigint,matches:{MATCHES}>")
    @words.in_slices
    def find(column: pa.Array) -> pa.Array:
        found = words.find_words(*words.text_bytes(column), _LETTERS)
        at, token = lookup(found.hash, index.hashes)
        ranks = index.rank[token]
        cut = np.searchsorted(at, found.bounds)
        wanted = np.unique(np.searchsorted(found.bounds, at[index.first[ranks]], "right") - 1)
        matches = [[] for _ in range(len(column))]
        for i in wanted.tolist():
            own = slice(cut[i], cut[i + 1])
            matches[i] = index.matches(at[own] - found.bounds[i], ranks[own])
        kind = pa.list_(pa.struct([("label", pa.string()), ("template", pa.string()), ("containment", pa.float64()),
                                   ("places", pa.list_(pa.int64()))]))
        return pa.StructArray.from_arrays([pa.array(np.diff(found.bounds)), pa.array(matches, kind)],
                                          ["n_words", "matches"])

    return find(text)


def find_licenses(docs: DataFrame, templates: list[Template] | None = None) -> DataFrame:
    """``docs`` with ``n_words`` and ``matches``, the blocks of each text that meet a template.

    Templates have any length from one word, whole licences too. Words are runs of ASCII letters, digits
    and characters outside ASCII, A-Z read as a-z. A template met in several
    blocks gives one entry with all places and the best containment. Null and
    empty texts have no words and no matches; every row is kept, repeated ones
    too; input columns with the two names are replaced.
    """
    templates = PHRASES + NOTICES if templates is None else templates
    tokens = sorted({h for t in templates for h in _tokens(t.text)})
    if any(not _tokens(t.text) for t in templates):
        raise ValueError("a template needs at least one word")
    index = TemplateIndex(templates, count_tokens(docs, tokens))
    scanned = docs.withColumn("_scan", scan(index, F.col("text")))
    return (scanned.withColumn("n_words", F.col("_scan.n_words")).withColumn("matches", F.col("_scan.matches"))
            .drop("_scan"))
