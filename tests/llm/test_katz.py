"""The language model against a plain Python version of the same formulas."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from chillwatch.llm import katz

TEXTS = ["the cat sat on the mat", "The cat  ran", "a dog sat on the cat", "", None, "the end", "zebra the cat", "the the the the the the the",
         "on the mat the dog sat", "über the cat", "a b c d e f g", "the cat sat on the mat"]


@pytest.fixture(scope="module")
def scored(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, score string")
    held = F.col("doc_id").isin(6, 8, 9)
    return {r["doc_id"]: r for r in katz.score_texts(docs, held, contexts=6).collect()}


def tokens(text):
    return [*re.findall(r"[^\x20\x09-\x0d]+", "".join(c.lower() if c.isascii() else c for c in text or "")), None]


def test_base_score_and_counts(scored):
    count = Counter(t for i, x in enumerate(TEXTS) if i not in (6, 8, 9) for t in tokens(x))
    total = sum(count.values())
    assert len(scored) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        row, own = scored[i], tokens(text)
        assert (row["n_tokens"], row["train_tokens"], row["held_out"]) == (len(own), total, i in (6, 8, 9))
        assert row["n_known"] == sum(count[t] > 0 for t in own)
        want = sum(math.log10((count[t] + 0.5) / (total + 0.5 * (len(count) + 1))) for t in own)
        assert row["base_score"] == pytest.approx(want)


def test_equal_texts_score_alike_and_training_text_scores_well(scored):
    assert scored[0]["score"] == pytest.approx(scored[11]["score"])
    assert scored[0]["score"] > scored[0]["base_score"]
    assert all(-100 < r["score"] < 0 for r in scored.values())


def katz_scores(held):
    """Every word is a context of its own."""
    texts = [tokens(t) for t in TEXTS]
    pairs = Counter(p for i, t in enumerate(texts) if i not in held for p in zip(["", *t], t))
    count = Counter(w for i, t in enumerate(texts) if i not in held for w in t)
    having = lambda counts: np.array([0, *[sum(c == r for c in counts.values()) for r in range(1, katz.DISCOUNTED + 2)]])
    kept = lambda counts, c: c * (katz.discounts(having(counts))[c] if c <= katz.DISCOUNTED else 1)
    total = sum(count.values())
    share = {w: kept(count, c) / (total + 1) for w, c in count.items()}
    unseen = 1 - sum(share.values())

    def probability(context, word):
        after = {w: c for (v, w), c in pairs.items() if v == context}
        room = sum(after.values()) + 1
        if word in after:
            return kept(pairs, after[word]) / room
        left = 1 - sum(kept(pairs, c) for c in after.values()) / room
        return left * share.get(word, unseen) / (1 - sum(share[w] for w in after))

    return [sum(math.log10(probability(*p)) for p in zip(["", *t], t)) for t in texts]


@pytest.mark.parametrize("contexts", [2, 3, 6, 1000])
def test_rare_words_are_contexts_of_their_own(spark, contexts):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    scored = katz.score_texts(docs, F.col("doc_id").isin(6, 8, 9), contexts=contexts).orderBy("doc_id").collect()
    assert [r["score"] for r in scored] == pytest.approx(katz_scores({6, 8, 9}), rel=1e-5)


def test_frequent_pairs_are_counted_in_all_texts_and_kept_out_of_the_table(spark):
    texts = [*TEXTS, *["the cat sat on the mat"] * 9, *["on the"] * 4]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    frequent = katz.frequent_words(docs, 1000)
    word = {int(h): w for w in {t for x in texts for t in tokens(x)[:-1]} for h in [katz.words.find_words(*katz.words.text_bytes(katz.pa.array([w])), katz._LETTERS).hash[0]]}
    name = lambda code: word[int(frequent[code - 2])] if code else None
    pairs = katz.frequent_pairs(docs, frequent)
    want = Counter(p for t in map(tokens, texts) for p in zip([None, *t], t))
    assert {(name(int(p) >> 16), name(int(p) & 0xFFFF)): n for p, n in zip(pairs.code, pairs.count)} == {p: n for p, n in want.items() if n > katz.DISCOUNTED}


def test_probabilities_of_every_context_sum_to_one():
    rng = np.random.default_rng(3)
    types, contexts = 40, 5
    pairs = rng.poisson(rng.gamma(0.4, 4, (contexts, types)))
    word = pairs.sum(axis=0)
    top = katz.DISCOUNTED + 1
    rows = []
    for c in range(contexts):
        seen = pairs[c] > 0
        own, after = pairs[c][seen], word[seen]
        rows.append([c, *[(own == r).sum() for r in range(1, top + 1)], own[own >= top].sum(),
                     *[(after == r).sum() for r in range(1, top)], after[after >= top].sum()])
    total, kinds, *having = katz._having(word)
    model = katz.build_model(np.array(rows, float), np.array([0, *having]), total, kinds, contexts)
    used = word > 0
    assert model.word(word[used]).sum() + model.unseen == pytest.approx(1)
    for c in range(contexts):
        known = np.exp(model.log_probability(np.full(used.sum(), c), pairs[c][used], word[used])).sum()
        unknown = np.exp(model.log_probability(np.array([c]), np.array([0]), np.array([0])))[0]
        assert known + unknown == pytest.approx(1)


def test_no_rows(spark):
    assert katz.score_texts(spark.createDataFrame([], "doc_id long, text string"), F.lit(False)).count() == 0
