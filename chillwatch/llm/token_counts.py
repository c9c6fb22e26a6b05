"""Count the tokens of texts under a unigram tokenizer without segmenting every word anew.

The best segmentation of a word depends only on its bytes, and its forward
scores up to any position only on the bytes before it. The distinct words of a
batch are therefore put in a trie, one level at a time; each node's best score
is computed once for all words that share the prefix, and a word's token count
is stored where it ends.
"""

from __future__ import annotations

import math
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chillwatch.llm import text as words

_SPACE_MARK = "▁".encode()
_LETTERS = words.alphabet(any_but_space=True, fold=False)
# A segmentation's cost is whole-number surprise times 2**24 plus its number of tokens, so that
# equally likely segmentations are settled by the fewer tokens and the count is read off the cost.
_COUNT_BITS = 24
# Longer words are segmented on their own: they share no prefixes worth a trie level each.
TRIE_BYTES = 256


def load_pieces(path: str | None = None) -> dict[bytes, int]:
    """Costs of the pieces of a SentencePiece model (default: ``piece_bpe_32k.model`` in TOKENIZER_DIR).

    A unigram model's pieces have log probabilities, which are taken as they
    are. A merge model's have only ranks (whole numbers); each then gets the
    probability of its rank by Zipf's law. Bytes that no piece covers cost one
    byte token each.
    """
    from sentencepiece import SentencePieceProcessor

    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=path)
    total = sum(1 / (r + 3) for r in range(model.get_piece_size()))
    pieces = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    only_ranks = all(model.get_score(i).is_integer() for i in pieces)
    return {model.id_to_piece(i).encode(): piece_cost(math.log(1 / (i + 3) / total) if only_ranks else model.get_score(i)) for i in pieces}


def piece_cost(log_probability: float) -> int:
    return (round(-log_probability * 1000) << _COUNT_BITS) + 1


def byte_cost(costs: dict[bytes, int]) -> int:
    """What a byte outside all pieces costs: more than any piece."""
    return max(costs.values(), default=1) + (10_000 << _COUNT_BITS)


class PieceTable:
    """Pieces by hash, for whole-array look-ups."""

    def __init__(self, costs: dict[bytes, int]):
        self.costs, self.fallback = costs, byte_cost(costs)
        data = np.frombuffer(b"".join(costs), np.uint8)
        ends = np.cumsum([len(p) for p in costs]).astype(np.int64)
        starts = ends - np.array([len(p) for p in costs], np.int64)
        hashes = words.span_hashes(data, starts, ends, _LETTERS.code)
        order = np.argsort(hashes)
        self.hashes, self.values = hashes[order], np.array(list(costs.values()), np.int64)[order]
        self.lengths = sorted({len(p) for p in costs})
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[(hashes >> np.uint64(44)).astype(np.int64)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the hashes that are pieces, and the pieces' costs."""
        at = np.flatnonzero(self.maybe[(hashes >> np.uint64(44)).astype(np.int64)])
        k = np.minimum(np.searchsorted(self.hashes, hashes[at]), len(self.hashes) - 1)
        same = self.hashes[k] == hashes[at]
        return at[same], self.values[k[same]]

    def count_long(self, word: bytes) -> int:
        """Tokens of one word."""
        best = [0]
        for end in range(1, len(word) + 1):
            options = [best[end - 1] + self.fallback]
            options += [best[end - n] + self.costs[word[end - n : end]] for n in self.lengths
                        if n <= end and word[end - n : end] in self.costs]
            best.append(min(options))
        return best[-1] & ((1 << _COUNT_BITS) - 1)

    def count_words(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Tokens of each word ``data[start:end]``, by one trie over all of them."""
        out, length = np.zeros(len(start), np.int64), end - start
        for i in np.flatnonzero(length > TRIE_BYTES):
            out[i] = self.count_long(data[start[i] : end[i]].tobytes())
        alive = np.flatnonzero(length <= TRIE_BYTES)
        node = np.zeros(len(start), np.int64)  # each word's node on the level just built
        nodes, best = [node], [np.zeros(1, np.int64)]  # by level: node of each word, cost of each node
        prefix = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(np.take(_LETTERS.code, data, mode="clip") * words._power(words._BASE, len(data)), out=prefix[1:])
        inverse = words._power(words._INVERSE, len(data) + 1)
        for depth in range(1, int(length[alive].max(initial=0)) + 1):
            alive = alive[length[alive] >= depth]
            branch = node[alive] * 256 + data[start[alive] + depth - 1]
            _, first, which = np.unique(branch, return_index=True, return_inverse=True)
            word = alive[first]  # one word through each new node
            cost = best[depth - 1][nodes[depth - 1][word]] + self.fallback
            to = start[word] + depth
            for n in self.lengths:
                if n > depth:
                    break
                hashes = words.mix((prefix[to] - prefix[to - n]) * inverse[to - n] + np.uint64(n))
                at, value = self.find(hashes)
                cost[at] = np.minimum(cost[at], best[depth - n][nodes[depth - n][word[at]]] + value)
            node = np.zeros(len(start), np.int64)
            node[alive] = which
            nodes.append(node)
            best.append(cost)
            if depth > self.lengths[-1]:
                nodes[depth - self.lengths[-1] - 1] = best[depth - self.lengths[-1] - 1] = None
            done = alive[length[alive] == depth]
            out[done] = cost[node[done]] & ((1 << _COUNT_BITS) - 1)
        return out


def count_tokens(text: Column, costs: dict[bytes, int]) -> Column:
    """``n_words`` (runs between white space) and ``n_tokens`` of each text; both 0 for null and empty."""
    table = PieceTable(costs)

    @F.arrow_udf("struct<n_words:bigint,n_tokens:bigint>")
    @words.in_slices
    def count(column: pa.Array) -> pa.Array:
        data, offsets = words.text_bytes(column)
        found = words.find_words(data, offsets, _LETTERS)
        _, first, which = np.unique(found.hash, return_index=True, return_inverse=True)
        start, end = found.start[first], found.end[first]
        # The distinct words one after the other, each behind the mark for the space before it.
        size = end - start + len(_SPACE_MARK)
        to = np.cumsum(size)
        at = np.arange(to[-1] if len(to) else 0) - np.repeat(to - size, size)
        source = np.repeat(start - len(_SPACE_MARK), size) + at
        mark = np.frombuffer(_SPACE_MARK, np.uint8)
        joined = np.where(at < len(mark), mark[np.minimum(at, len(mark) - 1)], data[np.maximum(source, 0)] if len(data) else 0)
        tokens = table.count_words(joined.astype(np.uint8), to - size, to)[which]
        total = np.concatenate([[0], np.cumsum(tokens)])
        return pa.StructArray.from_arrays([pa.array(np.diff(found.bounds)), pa.array(np.diff(total[found.bounds]))],
                                          ["n_words", "n_tokens"])

    return count(text)


def with_token_counts(docs: DataFrame, costs: dict[bytes, int] | None = None) -> DataFrame:
    """``docs`` with ``n_words`` and ``n_tokens``; every row is kept, columns of these names are replaced."""
    counts = count_tokens(F.col("text"), load_pieces() if costs is None else costs)
    return (docs.withColumn("_counts", counts).withColumn("n_words", F.col("_counts.n_words"))
            .withColumn("n_tokens", F.col("_counts.n_tokens")).drop("_counts"))
