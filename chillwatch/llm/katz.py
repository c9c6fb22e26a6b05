"""Score texts with a bigram language model that backs off by Katz's method.

A word seen after its context has the Good-Turing discounted share of the
context's count; what the discounts leave over goes to all other words in
proportion to their unigram probability, itself discounted to leave room for
one unseen word. The backoff weight makes each context's probabilities sum to
exactly one.

Every word is a context with counts and a backoff weight of its own. The n-gram
counts grow with the corpus and stay in a table that is partitioned by rare
word: a part holds all n-grams that begin with its rare words, so it finds their
backoff weights by itself, and those that lead from a frequent word to them. Only
counts and weights of the frequent words are sent to every task. The same holds
for the most frequent pairs of frequent words: their counts alone give their
probabilities, so texts are scored for them at once, and no part of the table
has to hold all places of such a pair. Each row of the table holds some n-grams with their counts and the documents they occur in, and
is scored where it lies.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chillwatch.llm import text as words
from chillwatch.llm.license_scan import count_tokens, lookup
from chillwatch.session import new_work_dir
from chillwatch.sources.sinks import materialize

# Words whose counts and backoff weights every task holds, and pairs of words whose counts it holds; this changes where
# others are found, but no score.
FREQUENT = 1 << 14
# Counts up to this one are discounted.
DISCOUNTED = 5
# Characters of text whose n-grams go to one part of the table.
PART_CHARS = 1 << 23
_LETTERS = words.alphabet(any_but_space=True)
_END = np.uint64(0x5851F42D4C957F2D)  # the token behind the last word
_BORDER, _RARE = 0, 1  # codes of tokens: a text's start or end, and words that are not frequent; those have 2, 3, ...
_HELD_OUT = 1 << 15

# The texts of one stretch: ids, numbers of tokens, what the frequent ones add to the base score, and frequent pairs to the score.
_TEXTS = "struct<ids:array<bigint>,n_tokens:array<bigint>,base:array<double>,score:array<double>>"
_TEXTS_ARROW = pa.struct([("ids", pa.list_(pa.int64())), ("n_tokens", pa.list_(pa.int64())), ("base", pa.list_(pa.float64())),
                          ("score", pa.list_(pa.float64()))])
_TABLE = ("part int, context binary, word binary, pair binary, rare binary, sizes binary, runs binary, chunk binary, "
          f"doc binary, times binary, chunks array<long>, texts {_TEXTS}, having array<long>")
_POSTED = ("part int, n_chunk long, owners binary, sizes binary, context binary, word binary, next binary, doc binary, "
           f"times binary, texts {_TEXTS}")


def frequent_words(docs: DataFrame, n: int = FREQUENT) -> np.ndarray:
    """Hashes (sorted) of about the ``n`` most frequent words, from the ``n`` most frequent of each stretch of text."""

    def count(batches):
        for batch in batches:
            for a, b in words.slices(batch.column(0)):
                found = words.find_words(*words.text_bytes(batch.column(0).slice(a, b - a)), _LETTERS)
                word, times = np.unique(found.hash, return_counts=True)
                top = np.argsort(-times, kind="stable")[:n]
                yield pa.RecordBatch.from_arrays([pa.array(word[top].view(np.int64)), pa.array(times[top])], ["word", "n"])

    top = (docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
           .orderBy(F.desc("n"), "word").limit(n).collect())
    return np.sort(np.array([r[0] for r in top], np.int64).view(np.uint64))


def _tokens(text: pa.Array, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How many tokens each text has, and hashes and codes of all. The token before a text's first has the start's code."""
    found = words.find_words(*words.text_bytes(text), _LETTERS)
    count = np.diff(found.bounds) + 1
    inner = np.ones(int(count.sum()), bool)
    inner[np.cumsum(count) - 1] = False
    word, code = np.full(len(inner), _END), np.full(len(inner), _BORDER, np.uint16)
    word[inner] = found.hash
    at, which = lookup(found.hash, frequent)
    known = np.full(len(found.hash), _RARE, np.uint16)
    known[at] = which + 2
    code[inner] = known
    return count, word, code


class Pairs(NamedTuple):
    """The most frequent pairs of frequent words, sorted by ``code`` (context and word in 16 bits each), and their counts."""

    code: np.ndarray
    count: np.ndarray

    def find(self, context: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which n-grams are among these pairs, and their indexes here."""
        return lookup(context.astype(np.uint64) << np.uint64(16) | word, self.code)


def frequent_pairs(docs: DataFrame, frequent: np.ndarray, n: int = FREQUENT) -> Pairs:
    """About the ``n`` most frequent pairs of ``frequent`` words (and a text's start or end) and their counts in all texts.

    Pairs that are seen too seldom to be safe from discounts are left out.
    """

    def stretches(batches):
        for batch in batches:
            for a, b in words.slices(batch.column(0)):
                code = _tokens(batch.column(0).slice(a, b - a), frequent)[2]
                context = np.roll(code, 1)
                known = (code != _RARE) & (context != _RARE)
                yield context[known], code[known]

    def candidates(batches):
        for context, code in stretches(batches):
            pair, times = np.unique(context.astype(np.int64) << 16 | code, return_counts=True)
            top = np.argsort(-times, kind="stable")[:n]
            yield pa.RecordBatch.from_arrays([pa.array(pair[top]), pa.array(times[top])], ["pair", "n"])

    texts, total = docs.select("text"), F.sum("n").alias("n")
    top = texts.mapInArrow(candidates, "pair long, n long").groupBy("pair").agg(total).orderBy(F.desc("n"), "pair").limit(n).collect()
    pairs = Pairs(np.sort(np.array([r[0] for r in top], np.uint64)), np.zeros(len(top), np.int64))

    def count(batches):
        times = np.zeros(len(pairs.code), np.int64)
        for context, code in stretches(batches):
            times += np.bincount(pairs.find(context, code)[1], minlength=len(times))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(times))), pa.array(times)], ["pair", "n"])

    for at, times in texts.mapInArrow(count, "pair long, n long").groupBy("pair").agg(total).collect():
        pairs.count[at] = times
    safe = pairs.count > DISCOUNTED
    return Pairs(pairs.code[safe], pairs.count[safe])


def _part(hashes: np.ndarray, parts: int) -> np.ndarray:
    return (words.mix(hashes) >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)


def _runs(values: np.ndarray) -> list[tuple[int, int]]:
    """Where each run of equal values begins and ends."""
    cuts = np.concatenate([[0], np.flatnonzero(values[1:] != values[:-1]) + 1, [len(values)]]).tolist()
    return list(zip(cuts, cuts[1:])) if len(values) else []


_ASKED = "part int, word binary, asking binary, times binary"


def _ask(frequent: np.ndarray, parts: int):
    """Count the rare words of each stretch of text, and note which parts need the count: those of rare words before it."""

    def ask(batches):
        for batch in batches:
            for a, b in words.slices(batch.column(1), 1 << 23):
                count, word, code = _tokens(batch.column(1).slice(a, b - a), frequent)
                trained = ~batch.column(2).slice(a, b - a).to_numpy(zero_copy_only=False).astype(bool)
                rare = np.flatnonzero(code == _RARE)
                asking = np.where(code[rare - 1] == _RARE, _part(word[rare - 1], parts), np.uint64(parts))
                unique, number = np.unique(word[rare], return_inverse=True)
                each, at = np.unique(number.astype(np.uint64) << np.uint64(32) | asking, return_inverse=True)
                times = np.bincount(at, np.repeat(trained, count)[rare], len(each)).astype(np.uint32)
                word, asking = unique[(each >> np.uint64(32)).astype(np.int64)], each.astype(np.uint32)
                part = _part(word, parts)
                order = np.argsort(part, kind="stable")
                part, word, asking, times = part[order], word[order], asking[order], times[order]
                cuts = _runs(part)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([int(part[i]) for i, _ in cuts], pa.int32()),
                     *[pa.array([c[i:j].tobytes() for i, j in cuts], pa.binary()) for c in (word, asking, times)]],
                    ["part", "word", "asking", "times"])

    return ask


def _answer(parts: int):
    """Add up the counts of a part's rare words and send them to the parts that need them."""

    def answer(batches):
        held = [r for batch in batches for r in batch.to_pylist()]
        word, asking, times = [np.frombuffer(b"".join(r[name] for r in held), kind)
                               for name, kind in (("word", np.uint64), ("asking", np.uint32), ("times", np.uint32))]
        del held
        unique, number = np.unique(word, return_inverse=True)
        total = np.bincount(number, times, len(unique)).astype(np.uint32)
        needed = asking < parts
        each = np.unique(asking[needed].astype(np.int64) << 32 | number[needed])
        part, number = each >> 32, each & 0xFFFFFFFF
        for i, j in _runs(part):
            row = [int(part[i]), None, unique[number[i:j]].tobytes(), total[number[i:j]].tobytes(), *[b""] * 5, None]
            yield pa.RecordBatch.from_arrays([pa.array([c], k) for c, k in zip(row, _POSTED_KINDS)], _POSTED_NAMES)

    return answer


_POSTED_KINDS = [pa.int32(), pa.int64()] + [pa.binary()] * 7 + [_TEXTS_ARROW]
_POSTED_NAMES = ["part", "n_chunk", "owners", "sizes", "context", "word", "next", "doc", "times", "texts"]


def _post(frequent: np.ndarray, counts: np.ndarray, pairs: Pairs, parts: int):
    """For each stretch of text and part of the table: its n-grams, and in which text each stands.

    An n-gram's owner is its context if that is rare, else its word if that is
    rare. Those of frequent words alone have none and are dealt one by one. The
    ``pairs`` are scored here and not posted. ``counts`` are the words' by code.
    """

    weight = np.log10(counts + 0.5)
    weight[_RARE] = 0
    # These pairs aren't discounted, and something follows each word, so its count is that of the context.
    pair_score = np.log10(pairs.count / (counts[(pairs.code >> np.uint64(16)).astype(np.int64)] + 1))

    def post(batches):
        chunk = 0
        for batch in batches:
            for a, b in words.slices(batch.column(1), 1 << 23):
                n = b - a
                count, word, code = _tokens(batch.column(1).slice(a, n), frequent)
                text = np.repeat(np.arange(n), count)
                base = np.bincount(text, weight[code], n)
                held = batch.column(2).slice(a, n).to_numpy(zero_copy_only=False).astype(bool)
                doc = (text + _HELD_OUT * held[text]).astype(np.uint64)
                context = np.roll(code, 1)
                unique, number = np.unique(word, return_inverse=True)
                number = number.astype(np.uint64)
                before, none = np.roll(number, 1), np.uint64(len(unique))
                at, which = pairs.find(context, code)
                score = np.bincount(text[at], pair_score[which], n)
                left = np.ones(len(code), bool)
                left[at] = False
                word, code, context, number, before, doc = [x[left] for x in (word, code, context, number, before, doc)]
                unique = np.append(unique, np.uint64(0))
                leads, follows = context == _RARE, code == _RARE
                owner = np.where(leads, before, np.where(follows, number, none))
                codes = context.astype(np.uint64) << np.uint64(16) | code
                part = _part(np.where(owner == none, codes * np.uint64(0x9E3779B97F4A7C15), unique[owner.astype(np.int64)]), parts)
                # The owner and this tell n-grams apart.
                other = np.where(leads & follows, number | np.uint64(1 << 32), codes)
                # part, owner, other, document: 12 + 20 + 33 + 16 bits would not hold every case, so sort in two steps.
                order = np.argsort(other << np.uint64(16) | doc, kind="stable")
                order = order[np.argsort((part << np.uint64(32) | owner)[order], kind="stable")]
                part, owner, other, doc = part[order], owner[order], other[order], doc[order]
                new = np.ones(len(order), bool)
                new[1:] = (owner[1:] != owner[:-1]) | (other[1:] != other[:-1]) | (doc[1:] != doc[:-1]) | (part[1:] != part[:-1])
                first = np.flatnonzero(new)
                times = np.diff(np.append(first, len(order))).astype(np.uint32)
                part, owner, doc, order = part[first], owner[first], doc[first].astype(np.uint16), order[first]
                context, code, word = context[order], code[order], word[order]
                both = (context == _RARE) & (code == _RARE)
                own = TaskContext.get().partitionId() << 32 | chunk
                rows = []
                for i, j in _runs(part):
                    begins = np.array([k for k, _ in _runs(owner[i:j])])
                    sizes = np.diff(np.append(begins, j - i)).astype(np.uint32)
                    rows.append((int(part[i]), own, unique[owner[i:j][begins].astype(np.int64)].tobytes(), sizes.tobytes(),
                                 context[i:j].tobytes(), code[i:j].tobytes(), word[i:j][both[i:j]].tobytes(),
                                 doc[i:j].tobytes(), times[i:j].tobytes(), None))
                rows.append((int(_part(np.array([own], np.uint64), parts)[0]), own, *[b""] * 7,
                             {"ids": batch.column(0).slice(a, n).to_pylist(), "n_tokens": count.tolist(), "base": base.tolist(),
                              "score": score.tolist()}))
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), _POSTED_KINDS)], _POSTED_NAMES)
                chunk += 1

    return post


def _sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, first) if len(first) else np.zeros(0, values.dtype)


def _having(counts: np.ndarray) -> list[int]:
    """Sum of the counts, how many there are above 0, and how many are 1, 2, ... DISCOUNTED + 1."""
    return [int(counts.sum()), int((counts > 0).sum()), *[int((counts == r).sum()) for r in range(1, DISCOUNTED + 2)]]


def _gather(batches):
    """Merge what was posted to a part: n-grams with their counts, then where they occur."""
    held = [r for batch in batches for r in batch.to_pylist()]
    answers, held = [r for r in held if r["n_chunk"] is None], [r for r in held if r["n_chunk"] is not None]
    if not held:
        return
    numbers = lambda rows, name, kind: np.frombuffer(b"".join(r[name] for r in rows), kind)
    asked, answered = numbers(answers, "owners", np.uint64), numbers(answers, "sizes", np.uint32)
    order = np.argsort(asked)
    asked, answered = asked[order], answered[order]
    sizes, context, word = numbers(held, "sizes", np.uint32), numbers(held, "context", np.uint16), numbers(held, "word", np.uint16)
    following = np.searchsorted(asked, numbers(held, "next", np.uint64))
    doc, times = numbers(held, "doc", np.uint16), numbers(held, "times", np.uint32)
    chunks, chunk = np.unique(np.array([r["n_chunk"] for r in held], np.int64), return_inverse=True)
    chunk = np.repeat(chunk.astype(np.uint32), [len(r["doc"]) // 2 for r in held])
    unique, number = np.unique(numbers(held, "owners", np.uint64), return_inverse=True)
    part, texts = held[0]["part"], [(r["n_chunk"], r["texts"]) for r in held if r["texts"] is not None]
    del held, answers
    # Owner (30 bits), whether both words are rare, and the codes or the number of the second word.
    pair = context.astype(np.int64) << 16 | word
    pair[(context == _RARE) & (word == _RARE)] = following | 1 << 32
    pair |= np.repeat(number, sizes).astype(np.int64) << 33
    del following
    order = np.argsort(pair, kind="stable")
    pair, doc, times, chunk = pair[order], doc[order], times[order], chunk[order]
    first = np.flatnonzero(np.diff(pair, prepend=-1))
    context, word = context[order[first]], word[order[first]]
    del order
    pair_count = _sums(np.where(doc < _HELD_OUT, times, 0).astype(np.int64), first)
    runs = np.diff(np.append(first, len(pair))).astype(np.uint32)
    pair = pair[first]
    number, leads, follows = pair >> 33, context == _RARE, word == _RARE
    # Something follows each word, so its n-grams as a context add up to its count.
    total = np.bincount(number[leads], pair_count[leads], len(unique)).astype(np.int64)
    rare = total[number]
    rare[leads & follows] = answered[pair[leads & follows] & 0xFFFFFFFF]
    sizes = np.bincount(number[leads], minlength=len(unique))
    row = [context, word, pair_count, rare[follows], sizes[sizes > 0].astype(np.uint32), runs, chunk, doc, times]
    rows = [[part, *[x.tobytes() for x in row], chunks.tolist(), None, _having(total)]]
    rows += [[part, *[b""] * 9, [c], t, None] for c, t in texts]
    kinds = [pa.int32()] + [pa.binary()] * 9 + [pa.list_(pa.int64()), _TEXTS_ARROW, pa.list_(pa.int64())]
    names = ["part", "context", "word", "pair", "rare", "sizes", "runs", "chunk", "doc", "times", "chunks", "texts", "having"]
    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)


def _ngrams(row: dict, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Codes of contexts and words, and the counts of n-grams and of their words; ``frequent`` has counts by code."""
    context, word = np.frombuffer(row["context"], np.uint16), np.frombuffer(row["word"], np.uint16)
    count = frequent[word]
    count[word == _RARE] = np.frombuffer(row["rare"], np.int64)
    return context, word, np.frombuffer(row["pair"], np.int64), count


def _by_count(frequent: np.ndarray):
    """Of each part and context: how many n-grams have which count (up to DISCOUNTED + 1), and sums of the larger counts.

    Rare contexts are in one row; it only counts for the discounts, which all contexts share.
    """
    top = DISCOUNTED + 1

    def by_count(batches):
        for batch in batches:
            for r in batch.to_pylist():
                context, _, pair, word = _ngrams(r, frequent)
                seen = pair > 0
                context, pair, word = context[seen].astype(np.int64), pair[seen], word[seen]
                used, place = np.unique(context, return_inverse=True)
                table = lambda c: np.bincount(place * (top + 1) + np.minimum(c, top), minlength=len(used) * (top + 1)).reshape(-1, top + 1)
                exact = np.bincount(place[pair == top], minlength=len(used))
                large = lambda c: np.bincount(place, np.where(c > DISCOUNTED, c, 0), len(used)).astype(np.int64)
                columns = [used, *table(pair)[:, 1:top].T, exact, large(pair), *table(word)[:, 1:top].T, large(word)]
                yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(c, np.int64)) for c in columns], _COUNTS)

    return by_count


def _with_pairs(by_context: np.ndarray, pairs: Pairs, frequent: np.ndarray) -> np.ndarray:
    """The counts by context (columns as in ``_COUNTS``) with those of ``pairs``, which the table doesn't hold."""
    own = np.zeros((len(pairs.code), len(_COUNTS)))
    own[:, 0] = pairs.code >> np.uint64(16)
    own[:, _COUNTS.index(f"p{DISCOUNTED + 1}")] = pairs.count == DISCOUNTED + 1
    own[:, _COUNTS.index("p_large")] = pairs.count
    own[:, _COUNTS.index("w_large")] = frequent[(pairs.code & np.uint64(0xFFFF)).astype(np.int64)]
    every = np.concatenate([by_context, own])
    context, at = np.unique(every[:, 0], return_inverse=True)
    return np.column_stack([context, *[np.bincount(at, c, len(context)) for c in every.T[1:]]])


_COUNTS = ["context", *[f"p{r}" for r in range(1, DISCOUNTED + 2)], "p_large", *[f"w{r}" for r in range(1, DISCOUNTED + 1)], "w_large"]


def discounts(having: np.ndarray) -> np.ndarray:
    """Katz's discount factor of the counts 0 to DISCOUNTED (0 unused), given how many n-grams have each count up to one more.

    Where the counts of counts give no factor between 0 and 1, half an occurrence is taken off.
    """
    factor = np.ones(DISCOUNTED + 1)
    rest = (DISCOUNTED + 1) * having[DISCOUNTED + 1] / max(having[1], 1)
    for r in range(1, DISCOUNTED + 1):
        good_turing = (r + 1) * having[r + 1] / max(r * having[r], 1)
        factor[r] = (good_turing - rest) / (1 - rest) if rest < 1 else 0
        if not 0 < factor[r] < 1:
            factor[r] = (r - 0.5) / r
    return factor


class Model(NamedTuple):
    """Everything but the n-gram counts: totals, discounts, and by frequent context its count and log backoff weight."""

    tokens: int
    types: int
    pair_discount: np.ndarray
    word_discount: np.ndarray
    unseen: float
    count: np.ndarray
    backoff: np.ndarray

    def word(self, count: np.ndarray) -> np.ndarray:
        """Unigram probability of words with these counts; all words never seen are one."""
        share = self.word_discount[np.minimum(count, DISCOUNTED)] * count / (self.tokens + 1)
        share = np.where(count > DISCOUNTED, count / (self.tokens + 1), share)
        return np.where(count > 0, share, self.unseen)

    def log_probability(self, context: np.ndarray, pair: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Natural log of P(word | context), given the counts of the pair and of the word."""
        kept = np.where(pair > DISCOUNTED, 1.0, self.pair_discount[np.minimum(pair, DISCOUNTED)])
        seen = np.log(np.maximum(kept * pair, 1e-300) / (self.count[context] + 1))
        return np.where(pair > 0, seen, self.backoff[context] + np.log(self.word(word)))

    def of_contexts(self, context: np.ndarray, pair: np.ndarray, word: np.ndarray) -> Model:
        """The model for other contexts (0, 1, ...), given all their n-grams."""
        n = int(context.max(initial=-1)) + 1
        total = lambda each: np.bincount(context, each, n)
        count = total(pair)
        lost = total(np.where(pair > DISCOUNTED, 0, 1 - self.pair_discount[np.minimum(pair, DISCOUNTED)]) * pair)
        followers = total(np.where(pair > 0, self.word(word), 0))
        backoff = np.log((1 + lost) / (count + 1)) - np.log(np.maximum(1 - followers, self.unseen))
        return self._replace(count=count, backoff=backoff)


def build_model(by_context: np.ndarray, words_having: np.ndarray, tokens: int, types: int, contexts: int) -> Model:
    """The model from the counts by context (columns as in ``_COUNTS``) and the numbers of words having each count."""
    r = np.arange(1, DISCOUNTED + 1)
    pairs, words_after = by_context[:, 1 : DISCOUNTED + 1], by_context[:, DISCOUNTED + 3 : 2 * DISCOUNTED + 3]
    pair_discount = discounts(np.concatenate([[0], by_context[:, 1 : DISCOUNTED + 2].sum(axis=0)]))
    word_discount = discounts(words_having)
    low = (words_having[1 : DISCOUNTED + 1] * r).sum()
    used = (word_discount[1:] * words_having[1 : DISCOUNTED + 1] * r).sum() + tokens - low
    unseen = 1 - used / (tokens + 1)
    count, backoff = np.zeros(contexts), np.zeros(contexts)
    at = by_context[:, 0].astype(np.int64)
    count[at] = pairs @ r + by_context[:, DISCOUNTED + 2]
    kept = (pairs @ (pair_discount[1:] * r) + by_context[:, DISCOUNTED + 2]) / (count[at] + 1)
    followers = (words_after @ (word_discount[1:] * r) + by_context[:, -1]) / (tokens + 1)
    backoff[at] = np.log(1 - kept) - np.log(np.maximum(1 - followers, unseen))
    return Model(tokens, types, pair_discount, word_discount, unseen, count, backoff)


_PARTIAL = f"chunk long, texts {_TEXTS}, doc binary, n_unknown binary, base binary, score binary"


def _score(model: Model, known: np.ndarray):
    """Sum the scores of each text's tokens within a part; one row for each stretch of texts.

    Nearly all of what is sent on is ``score``: texts are numbered by steps, and
    unknown and rare words, which alone count in the other sums, are few.
    """

    def score(batches):
        for batch in batches:
            for r in batch.to_pylist():
                if r["texts"] is not None:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(r["chunks"]), pa.array([r["texts"]], _TEXTS_ARROW), *[pa.array([b""])] * 4], _NAMES)
                    continue
                get = lambda name, kind: np.frombuffer(r[name], kind)
                runs, (context, code, pair, word) = get("runs", np.uint32), _ngrams(r, known)
                base = np.where(code == _RARE, np.log10(word + 0.5), 0)
                full, rare = model.log_probability(context, pair, word), context == _RARE
                sizes = get("sizes", np.uint32)
                ngrams = np.repeat(np.arange(len(sizes)), sizes), pair[rare], word[rare]
                full[rare] = model.of_contexts(*ngrams).log_probability(*ngrams)
                full /= np.log(10)
                times = get("times", np.uint32).astype(np.float64)
                place, at = np.unique(get("chunk", np.uint32).astype(np.int64) << 16 | get("doc", np.uint16), return_inverse=True)
                total = lambda each: np.bincount(at, times * np.repeat(each, runs), len(place))
                cuts = np.searchsorted(place >> 16, np.arange(len(r["chunks"]) + 1))
                doc = (place & 0xFFFF).astype(np.uint16)
                step = np.diff(doc, prepend=np.uint16(0))
                first = cuts[:-1][np.diff(cuts) > 0]
                step[first] = doc[first]
                sums = [step, total(word == 0).astype(np.uint32), total(base), total(full).astype(np.float32)]
                split = [pa.array([c[i:j].tobytes() for i, j in zip(cuts, cuts[1:])], pa.binary()) for c in sums]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(r["chunks"], pa.int64()), pa.nulls(len(r["chunks"]), _TEXTS_ARROW), *split], _NAMES)

    return score


_NAMES = ["chunk", "texts", "doc", "n_unknown", "base", "score"]


def _finish(model: Model):
    """Add up what the parts found for the texts of one stretch."""
    log_total = np.log10(model.tokens + 0.5 * (model.types + 1))

    def finish(table: pa.Table) -> pa.Table:
        texts = next(t for t in table.column("texts").to_pylist() if t is not None)
        n_tokens = np.array(texts["n_tokens"], np.int64)
        doc = np.concatenate([np.cumsum(np.frombuffer(d, np.uint16), dtype=np.uint16) for d in table.column("doc").to_pylist()])
        held, at = np.zeros(len(n_tokens), bool), doc & (_HELD_OUT - 1)
        held[at] = doc >= _HELD_OUT
        total = lambda name, kind: np.bincount(at, np.frombuffer(b"".join(table.column(name).to_pylist()), kind), len(n_tokens))
        return pa.table({"doc_id": pa.array(texts["ids"], pa.int64()), "held_out": held, "n_tokens": n_tokens,
                         "n_known": n_tokens - total("n_unknown", np.uint32).astype(np.int64),
                         "base_score": texts["base"] + total("base", np.float64) - n_tokens * log_total,
                         "score": texts["score"] + total("score", np.float32)})

    return finish


def score_texts(docs: DataFrame, held_out: Column, contexts: int = FREQUENT) -> DataFrame:
    """Learn from the ``docs`` that are not ``held_out`` and score all.

    Returns doc_id, held_out, n_tokens, n_known (tokens seen in training),
    train_tokens, base_score (log10 probability under smoothed word frequencies)
    and score (log10 probability under the model), one row for each input row.
    Tokens are the runs between white space, A-Z read as a-z, and one end. A null
    or empty text is its end alone; a null ``held_out`` counts as false. Without
    training text every token is the one unseen word. ``contexts`` bounds what
    every task holds in memory and changes no score.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    trained = rows.where(~F.col("held_out"))
    chars, texts = rows.agg(F.sum(F.length("text")), F.count_if(~F.col("held_out"))).first()
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), (chars or 0) // PART_CHARS + 1)
    own = frequent_words(trained, contexts - 2)
    known = count_tokens(trained, own.tolist(), _LETTERS) | {int(_END): texts}

    by_code = np.array([texts, 0, *[known[w] for w in own.tolist()]], np.int64)
    pairs = frequent_pairs(trained, own, contexts)

    asked = rows.mapInArrow(_ask(own, parts), _ASKED).repartitionById(parts, F.col("part"))
    posted = rows.mapInArrow(_post(own, by_code, pairs, parts), _POSTED).union(asked.mapInArrow(_answer(parts), _POSTED))
    table = materialize(posted.repartitionById(parts, F.col("part")).mapInArrow(_gather, _TABLE), new_work_dir(spark, "ngrams"))

    ngrams = table.where("texts is null").select("context", "word", "pair", "rare")
    counts = ngrams.mapInArrow(_by_count(by_code), ", ".join(f"{c} long" for c in _COUNTS))
    found = counts.groupBy("context").agg(*[F.sum(c).alias(c) for c in _COUNTS[1:]]).collect()
    sums = table.where("texts is null").agg(*[F.sum(F.col("having")[k]) for k in range(DISCOUNTED + 3)]).first()
    # Frequent words are spread over parts, so the parts' sums leave them out.
    tokens, types, *having = (np.array([x or 0 for x in sums]) + _having(np.array(list(known.values())))).tolist()
    by_context = _with_pairs(np.array(found, np.float64).reshape(-1, len(_COUNTS)), pairs, by_code)
    model = build_model(by_context, np.array([0, *having]), tokens, types, contexts)
    scored = table.mapInArrow(_score(model, by_code), _PARTIAL).groupBy("chunk").applyInArrow(
        _finish(model), "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double")
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score")
