"""The corpus operators against brute-force versions on small invented texts, odd rows included."""

from __future__ import annotations

import random
import re
import struct
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from chillwatch.llm import (decontamination, license_scan, packing, phrases, resampling, sharding, similar_texts,
                            token_counts, url_rules)

SCHEMA = "doc_id long, text string, source string, part string, score double"


def invented(n, seed):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(["ka", "lo", "mi", "ter", "su"]) for _ in range(rng.randint(2, 4))) for _ in range(n))


BASE = invented(120, 1).split()
TEXTS = [" ".join(BASE), " ".join(BASE[:60] + ["changed"] + BASE[61:]), " ".join(BASE).upper(), invented(80, 2), None, "", "  ", "two words",
         "Two, words!", "é", invented(3000, 3), " ".join(BASE[:100])]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, f"s{i % 3}" if i % 4 else None, "p", 1.0) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, (None, TEXTS[3], "s", None, None), rows[3]], SCHEMA).cache()


def shingle_set(text):
    found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
    return {tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def test_near_duplicates_match_all_pairs(docs):
    rows = similar_texts.near_duplicates(docs).collect()
    sets = [shingle_set(r.text) or {("", r.text or "")} for r in docs.collect()]
    links, root = [0] * len(sets), list(range(len(sets)))
    for a, b in combinations(range(len(sets)), 2):
        if len(sets[a] & sets[b]) / len(sets[a] | sets[b]) >= 0.8:
            links[a], links[b] = links[a] + 1, links[b] + 1
            root = [root[a] if r == root[b] else r for r in root]
    ids = [r.doc_id for r in docs.collect()]
    name = {r: min(i for i, x in zip(ids, root) if x == r and i is not None) for r in root}
    want = sorted(((i, name[r], n) for i, r, n in zip(ids, root, links)), key=str)
    assert sorted(((r.doc_id, r.class_id, r.n_links) for r in rows), key=str) == want


def test_large_groups_are_compared_in_parts(spark, monkeypatch):
    monkeypatch.setattr(similar_texts, "PART", 3)
    texts = [" ".join(BASE[:k] + [f"new{k}"] + BASE[k + 1 :]) for k in range(10, 22)]
    rows = similar_texts.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    want = [sum(len(shingle_set(a) & shingle_set(b)) / len(shingle_set(a) | shingle_set(b)) >= 0.8 for b in texts) - 1 for a in texts]
    assert [r.n_links for r in sorted(rows)] == want and {r.class_id for r in rows} == {0}


def test_one_of_each_class_stays(docs):
    kept = similar_texts.one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == [0, 3, 4, 6, 7, 9, 10]


def test_license_phrases_and_notices(spark):
    texts = ["Released under the MIT\nLicense. mit license", "Licensed under CC BY-NC 4.0.", "mit x license", None, "GENERAL public license " * 40]
    found = license_scan.find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    places = [{m.template: m.places for m in r.matches} for r in sorted(found)]
    assert places[0]["mit license"] == [3, 5] and {m.label for m in found[1].matches} == {"cc-by-nc"}
    assert places[2] == places[3] == {} and places[4]["general public license"] == list(range(0, 120, 3))
    assert [r.n_words for r in sorted(found)] == [7, 7, 3, 0, 120]


def test_licenses_match_a_comparison_of_every_block_with_every_template(spark):
    rng, licence = random.Random(8), invented(700, 8)
    templates = [license_scan.Template("whole", licence), license_scan.Template("part", " ".join(licence.split()[200:260]), 0.7),
                 license_scan.Template("short", " ".join(licence.split()[:9])), license_scan.Template("word", "kakaka", 1.0)]
    edited = lambda share: " ".join("other" if rng.random() < share else w for w in licence.split())
    texts = [f"{invented(k * 37, k)} {edited(share)} {invented(50, k)}" for k, share in enumerate((0, 0.05, 0.15, 0.2, 0.25, 0.3, 0.5))]
    texts += [invented(2000, 9), " ".join(licence.split()[195:262]), " ".join(reversed(licence.split())), "", None]
    split = lambda text: re.findall(r"\w+", text or "")
    want = []
    for text in texts:
        words, found = split(text), {}
        for t in templates:
            own, step = set(split(t.text)), license_scan.block_step(len(split(t.text)))
            shares = [len(own & set(words[a : a + 2 * step])) / len(own) for a in range(0, len(words), step)]
            if max(shares, default=0) >= t.threshold - 1e-9:
                found[t.label] = max(shares)
        want.append(found)
    rows = license_scan.find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), templates).sort("doc_id").collect()
    assert [{m.label: m.containment for m in r.matches} for r in rows] == want
    assert "whole" in want[1] and "whole" not in want[6] and "part" in want[8]


def test_packing_keeps_everything_and_keeps_conflicts_apart(docs):
    made = packing.pack(docs, similar_texts.near_duplicates(docs), capacity=128).collect()
    pieces = [p for s in made for p in s.pieces]
    assert sum(p.length for p in pieces) == sum(len((r.text or "").split()) + 1 for r in docs.collect())
    source = {r.doc_id: r.source for r in docs.collect()}
    for s in made:
        held = [source[i] for i in s.doc_ids if source[i] is not None]
        assert s.n_tokens <= 128 and len(held) == len(set(held)) and len({0, 1, 2} & set(s.doc_ids)) <= 1


def test_leaks_verbatim_and_edited(spark):
    item = invented(40, 5).split()
    edited = item[:10] + ["other"] + item[11:25] + item[26:]
    texts = [invented(200, 6) + " " + " ".join(item) + " " + invented(50, 7), invented(30, 8) + " " + " ".join(edited), invented(300, 9), None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, " ".join(item)), (2, "a b"), (3, None)], "item_id long, text string")
    found = {r.doc_id: r for r in decontamination.find_leaks(docs, items).collect()}
    assert set(found) == {0, 1} and found[0].score == 1 and found[0].last_word == 239 and 0.8 < found[1].score < 1
    assert decontamination.without_leaks(docs, items).count() == 3
    assert decontamination.find_leaks(docs, items.limit(0)).count() == 0


def test_items_in_everyday_words_are_found_when_their_rarest_run_is_edited(spark):
    texts = ["day the we by are at " * 400 + "sea " * 200, "we are at the bay by day"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(7, "we are at the sea by day")], "item_id long, text string")
    assert 1 in [r.doc_id for r in decontamination.find_leaks(docs, items).collect()]


def test_alignment_scores_equal_a_plain_smith_waterman():
    rng = random.Random(11)
    pairs = [([rng.randrange(6) for _ in range(rng.randint(1, 40))], [rng.randrange(6) for _ in range(rng.randint(1, 20))]) for _ in range(200)]
    pairs += [([1, 2, 3, 9, 4, 5, 6], [1, 2, 3, 4, 5, 6]), ([7, 7], [8, 8, 8]), ([0] * 5, [0] * 9)]

    def best(passage, item):
        score = {}
        for j, b in enumerate(item):
            for i, a in enumerate(passage):
                before = lambda x, y: score.get((x, y), 0)
                score[i, j] = max(0, before(i - 1, j - 1) + (1 if a == b else -1), before(i - 1, j) - 1, before(i, j - 1) - 1)
        top = max(score.values())
        return top, {i for (i, _), points in score.items() if points == top}

    scores, ends = decontamination.align([np.array(p) for p, _ in pairs], [np.array(i) for _, i in pairs])
    for (passage, item), score, end in zip(pairs, scores, ends):
        top, places = best(passage, item)
        assert score == top and (end in places or not top)


def unigram_model(path, pieces):
    """Write a SentencePiece unigram model (a protocol buffer) with the given pieces and log probabilities."""
    field = lambda number, data: bytes([number << 3 | 2, len(data)]) + data
    entry = lambda piece, score, kind: field(1, field(1, piece.encode()) + bytes([2 << 3 | 5]) + struct.pack("<f", score) + bytes([3 << 3, kind]))
    path.write_bytes(entry("<unk>", 0, 2) + b"".join(entry(p, s, 1) for p, s in pieces.items()) + field(2, bytes([3 << 3, 1])))
    return str(path)


def test_token_counts_equal_the_tokenizer_of_a_unigram_model(spark, tmp_path):
    rng = random.Random(5)
    pieces = {p: -rng.uniform(2, 12) for p in ["▁", *"kalomiters u".replace(" ", ""), "▁ka", "lo", "mi", "ter", "su", "kalo", "▁mi", "term", "sulo", "erka"]}
    model = unigram_model(tmp_path / "unigram.model", pieces)
    texts = [invented(n, n) for n in (1, 5, 40, 300)]
    own = SentencePieceProcessor(model_file=model)
    assert own.get_score(3) % 1
    found = token_counts.with_token_counts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), token_counts.load_pieces(model))
    assert [r.n_tokens for r in found.sort("doc_id").collect()] == [len(own.encode(t)) for t in texts]


def test_token_counts_match_plain_dynamic_programming(docs):
    pieces = {p.encode(): token_counts.piece_cost(c) for p, c in [("▁", -3), ("▁ka", -2), ("lo", -2), ("mi", -2), ("ter", -2.5), ("k", -4), ("a", -4), ("kalo", -3)]}
    other = token_counts.byte_cost(pieces)

    def count(word):
        best, data = [(0)], ("▁" + word).encode()
        for end in range(1, len(data) + 1):
            best.append(min([best[end - 1] + other] + [best[a] + pieces[data[a:end]] for a in range(end) if data[a:end] in pieces]))
        return best[-1] % (1 << 24)

    for r in token_counts.with_token_counts(docs, pieces).collect():
        assert r.n_tokens == sum(count(w) for w in (r.text or "").split()) and r.n_words == len((r.text or "").split())


def test_phrases_are_the_shortest_new_ones():
    for text in (b"", b"a", b"aaaaaaaa", TEXTS[0].encode(), TEXTS[10].encode()):
        seen, ends, start = set(), [], 0
        for end in range(1, len(text) + 1):
            if text[start:end] not in seen:
                seen.add(text[start:end])
                ends.append(end)
                start = end
        assert phrases.phrase_ends(text) == ends


def test_rows_meet_the_one_that_follows(spark):
    rows = spark.createDataFrame([(i * 7 % 50, str(i)) for i in range(50)], "doc_id long, text string")
    got = phrases.in_order(rows, "doc_id").withColumn("next", phrases.following("doc_id", "doc_id")).where("not _guest").collect()
    assert sorted((r.doc_id, r.next) for r in got) == [(i, (i + 1) % 50) for i in range(50)]


def test_resampling_prefers_text_like_the_good(spark):
    # 75 labelled good texts set the sample size, so about one good text in 76 may weigh less than all of them.
    good, bad = [invented(60, 100 + i) for i in range(300)], ["$$ ## " + invented(5, i).upper() * 9 for i in range(100)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(good + bad)], "doc_id long, text string, selected int")
    labels = spark.createDataFrame([(i, int(i < 300)) for i in range(0, 400, 2)], "doc_id long, quality int")
    kept = {r.doc_id for r in resampling.resample(docs, labels).where("selected").collect()}
    assert len(kept & set(range(300))) >= 290 and len(kept - set(range(300))) <= 10
    assert resampling.resample(docs, labels, k=7).where("selected").count() == 7
    assert resampling.resample(docs, labels.limit(0)).where("selected").count() == 400


def test_shards_are_even_and_few_keys_move():
    names = [f"s{k}" for k in range(10)]
    table, fewer = sharding.fill_table(names, 1009), sharding.fill_table(names[:-1], 1009)
    assert {table.count(k) for k in range(10)} <= {100, 101}
    assert sum(a != b for a, b in zip(table, fewer) if a != 9) < 250


def test_urls(spark):
    urls = ["http://a.NET/x", "https://example.net/en/1?q", "http://example.net", "http://x.org/fr/", None, "nonsense", "http://b.com/casino/1", "http://notexample.com/de/"]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    got = [(r.host, r.path, r.rule, r.verdict) for r in url_rules.judge_urls(pages, url_rules.rules_table(spark)).orderBy("page_id").collect()]
    assert got == [("a.net", "/x", "net/", "block"), ("example.net", "/en/1", "example.net/en/", "allow"), ("example.net", "", None, "allow"),
                   ("x.org", "/fr/", "org/fr/", "allow"), ("", "", None, "allow"), ("", "", None, "allow"),
                   ("b.com", "/casino/1", "*casino*", "block"), ("notexample.com", "/de/", None, "allow")]


def test_empty_tables(docs):
    none = docs.limit(0)
    assert similar_texts.near_duplicates(none).count() == packing.pack(none).count() == 0
    assert license_scan.find_licenses(none).count() == phrases.in_order(none, "doc_id").count() == 0
    assert resampling.resample(none, none.select("doc_id", F.lit(1).alias("quality"))).count() == 0


def test_site_rules_decide_before_word_rules(spark):
    """Every URL against all rules, one by one; the sites are made up."""
    hosts = ["a.net", "net", "example.net", "m.example.net", "example.com", "my.example.com", "org", "x.org", "notexample.com", "casino.org", "b.io"]
    paths = ["", "/", "/en/", "/en/casino", "/de/", "/de/free-money/1", "/fr/", "/fr/Free-Money", "/Casino/1", "/casinos", "/free/money", "/x?casino"]
    urls = [f"https://{host}{path}" for host in hosts for path in paths]
    judged = url_rules.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), url_rules.rules_table(spark))
    for row in judged.collect():
        host, path = re.match(r"https://([^/?]*)([^?]*)", urls[row.page_id]).groups()
        sites = [(len(h + p), h + p, v) for v, h, p in url_rules.SITE_RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
        said = [(len(w), f"*{w}*", v) for v, w in url_rules.WORD_RULES if re.search(rf"(?<![a-z0-9]){w}(?![a-z0-9])", f"{host} {path}".lower())]
        want = max(sites or said or [(0, None, "allow")])
        assert (row.host, row.path, row.rule, row.verdict) == (host, path, *want[1:]), urls[row.page_id]


def test_the_tightest_compatible_sequence_is_chosen():
    """Against a search through all open sequences."""
    rng = random.Random(4)
    rows = [(i, rng.randint(1, 70), rng.choice(["a", "b", "c", None]), rng.choice([None, None, 1, 2, 3])) for i in range(300)]
    made = packing.pack_group(rows, 64)
    source, cluster, lengths = {r[0]: r[2] for r in rows}, {r[0]: r[3] for r in rows}, {r[0]: r[1] % 64 for r in rows}
    kept = [[i for i, _, _ in s] for s in made if s[0][2] < 64]
    for s in kept:
        for kind in (source, cluster):
            held = [kind[i] for i in s if kind[i] is not None]
            assert len(held) == len(set(held))
    open_, order = [], sorted((r for r in rows if r[1] % 64), key=lambda r: (-(r[1] % 64), r[0]))
    for i, *_ in order:
        fits = [s for s in open_ if sum(lengths[j] for j in s) + lengths[i] <= 64
                and not any(kind[i] is not None and kind[i] == kind[j] for j in s for kind in (source, cluster))]
        tightest = min((64 - sum(lengths[j] for j in s) for s in fits), default=None)
        mine = next(s for s in kept if i in s)
        before = mine[: mine.index(i)]
        assert (64 - sum(lengths[j] for j in before) == tightest) if before else tightest is None
        open_ = [s for s in open_ if s != before] + [[*before, i]]
