"""Every stage of the corpus pipeline on a small invented corpus with awkward columns."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from chillwatch.sources.tables import table_path

COLUMNS = "doc_id long, text string, source string, selected string, log_weight int, `a.b` string, document string"


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Good texts in one vocabulary and bad ones in another; a copy, an edited copy, a benchmark passage, null and empty texts."""
    rng = random.Random(1)
    text = lambda syllables: " ".join(rng.choice(syllables) + rng.choice(syllables) for _ in range(120))
    good, bad = ["ka", "lo", "mi", "ter", "su", "ran", "el"], ["xx", "zq", "vv", "qj", "jx", "wz", "kk"]
    texts = {i: text(good if i % 4 else bad) for i in range(200)}
    item = text(good).split()[:30]
    texts |= {200: texts[1], 201: f"edited {texts[2]}", 202: f"{text(good)} {' '.join(item)} {text(good)}", 203: None, 204: ""}
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, f"s{i}", "mine", i, "dotted", None) for i, t in texts.items()]
    spark.createDataFrame(rows, COLUMNS).write.parquet(table_path(folder, "documents"))
    spark.createDataFrame([(i, int(i % 4 > 0), 0) for i in range(100)], "doc_id long, quality int, toxic int").write.parquet(table_path(folder, "labels"))
    spark.createDataFrame([(1, " ".join(item))], "item_id long, text string").write.parquet(table_path(folder, "benchmark"))
    return folder, {r[0]: r for r in rows}


def test_stages(spark, corpus):
    folder, rows = corpus
    docs = spark.read.parquet(table_path(folder, "documents"))
    schema, left = docs.schema, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).checkpoint()
        assert docs.schema == schema
        kept = {r.doc_id: tuple(r) for r in docs.collect()}
        assert all(row == rows[i] for i, row in kept.items())
        left[name] = set(kept)
    good = {i for i in rows if i % 4 and i < 200}
    # The cut lies at the lowest of some 37 good documents that the model hasn't seen, so about 4 of 150 fall below it.
    assert len(good - left["quality"]) <= 12 and len(set(range(0, 200, 4)) & left["quality"]) <= 2
    assert left["quality"] - left["near duplicates"] <= {200, 201, 203, 204}
    assert len({1, 200} & left["near duplicates"]) == 1 == len({2, 201} & left["near duplicates"])
    assert left["near duplicates"] - left["benchmark decontamination"] == {202} & left["near duplicates"]
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder).collect()
    assert {i for s in packed for i in s.doc_ids} == left["benchmark decontamination"]
    whole = corpus_pipeline.run(spark, folder).collect()
    assert {i for s in whole for i in s.doc_ids} == left["benchmark decontamination"]
