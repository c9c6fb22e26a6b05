"""Words of many texts at once, as 64-bit hashes.

Arrow hands a task the texts of a batch as one run of UTF-8 bytes. The
functions here find the words in such a run and hash them with whole-array
steps, so a task never loops over words in Python. All bytes above 0x7F count
as word bytes, so a letter outside ASCII is never cut.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import wraps
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Bytes handled in one step; bounds the memory of the 8-byte arrays, also for one very long text.
PIECE = 1 << 16
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (one to one)."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class Alphabet(NamedTuple):
    """``kind``: 0 for bytes between words, else the kind of word a byte belongs to. ``code``: its hash value."""

    kind: np.ndarray
    code: np.ndarray


def alphabet(punctuation: bool = False, any_but_space: bool = False, fold: bool = True) -> Alphabet:
    """Which bytes form words.

    By default ASCII letters, digits and everything outside ASCII. With
    ``punctuation`` runs of other visible characters are words of their own;
    with ``any_but_space`` a word is whatever stands between white space.
    ``fold`` reads A-Z as a-z.
    """
    b = np.arange(256)
    space = (b == 0x20) | ((b >= 0x09) & (b <= 0x0D))
    letter = (b >= 0x80) | ((b >= 48) & (b <= 57)) | ((b >= 65) & (b <= 90)) | ((b >= 97) & (b <= 122))
    kind = letter.astype(np.uint8)
    if punctuation:
        kind[~letter & ~space] = 2
    if any_but_space:
        kind = (~space).astype(np.uint8)
    folded = np.where(fold & (b >= 65) & (b <= 90), b + 32, b)
    return Alphabet(kind, mix(folded.astype(np.uint64) + np.uint64(1)))


class Words(NamedTuple):
    """Words in reading order; those of text ``i`` are ``bounds[i]:bounds[i + 1]``. ``start``/``end``: byte positions."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    bounds: np.ndarray


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and where each text begins (null reads as empty)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, width)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


_powers: dict[str, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1), modulo 2**64."""
    known = _powers.get(str(base))
    if known is None or len(known) < n:
        factors = np.full(max(n, 2 * PIECE), base, np.uint64)
        factors[0] = 1
        known = _powers[str(base)] = np.cumprod(factors)
    return known[:n]


def _pieces(data: np.ndarray, kind: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut the bytes into runs of about PIECE that end between words."""
    at = 0
    while at < len(data):
        to = min(at + PIECE, len(data))
        while to < len(data):
            gap = kind[data[to : to + PIECE]] == 0
            k = int(gap.argmax())
            if gap[k]:
                to += k
                break
            to += len(gap)
        yield at, to
        at = to


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, code: np.ndarray) -> np.ndarray:
    """Hash of the bytes of each span; equal spans have equal hashes wherever they stand."""
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(np.take(code, data, mode="clip") * _power(_BASE, len(data)), out=total[1:])
    return mix((total[end] - total[start]) * _power(_INVERSE, len(data) + 1)[start] + (end - start).astype(np.uint64))


def find_words(data: np.ndarray, offsets: np.ndarray, letters: Alphabet) -> Words:
    """All words of the texts that stand one after the other in ``data``."""
    starts, ends, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for a, b in _pieces(data, letters.kind):
        piece = data[a:b]
        kind = np.take(letters.kind, piece, mode="clip")
        change = np.empty(len(piece) + 1, bool)
        change[0] = change[-1] = True
        np.not_equal(kind[1:], kind[:-1], out=change[1:-1])
        inner = offsets[np.searchsorted(offsets, a) : np.searchsorted(offsets, b, "right")]
        change[inner - a] = True  # no word runs from one text into the next
        edges = np.flatnonzero(change)
        keep = kind[edges[:-1]] != 0
        start, end = edges[:-1][keep], edges[1:][keep]
        starts.append(start + a)
        ends.append(end + a)
        hashes.append(span_hashes(piece, start, end, letters.code))
    start = np.concatenate(starts)
    return Words(start, np.concatenate(ends), np.concatenate(hashes), np.searchsorted(start, offsets))


def owners(bounds: np.ndarray) -> np.ndarray:
    """For each word the number of its text in the batch."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and their bounds by text.

    A text of fewer words has one shingle, all its words; one without words has none.
    """
    counts = np.diff(words.bounds)
    made = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    n, bounds = len(words.hash), np.concatenate([[0], np.cumsum(made)])
    runs = np.zeros(n, np.uint64)
    for k in range(size):
        runs *= np.uint64(_BASE)
        runs[: max(n - k, 0)] += words.hash[k:]
    last = np.ones(n, bool)  # where a run would reach into the next text
    for k in range(1, size):
        ends = words.bounds[1:][counts >= k] - k
        last[ends] = False
    short = np.flatnonzero((counts > 0) & (counts < size))
    for i in short:
        runs[words.bounds[i]] = np.bitwise_xor.reduce(mix(words.hash[words.bounds[i] : words.bounds[i + 1]] + np.arange(counts[i], dtype=np.uint64)))
    last[words.bounds[:-1][short]] = True
    out = runs[last]
    return mix(out), bounds


def word_hash(word: str, letters: Alphabet) -> int:
    """The hash that :func:`find_words` gives a single word."""
    data = np.frombuffer(word.encode(), np.uint8)
    return int(span_hashes(data, np.array([0]), np.array([len(data)]), letters.code)[0])


def slices(column: pa.Array, size: int = 1 << 22, rows: int = 1 << 15) -> Iterator[tuple[int, int]]:
    """Cut a string column into stretches of at most ``size`` bytes (or one text) and ``rows`` rows."""
    _, offsets = text_bytes(column)
    at = 0
    while at < len(column):
        to = int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1
        to = min(max(to, at + 1), at + rows, len(column))
        yield at, to
        at = to


def in_slices(work: Callable[[pa.Array], pa.Array], size: int = 1 << 22) -> Callable[[pa.Array], pa.Array]:
    """Run ``work`` on one slice of a column after the other, so that its memory doesn't grow with the batch."""

    @wraps(work)
    def run(column: pa.Array) -> pa.Array:
        parts = [work(column.slice(a, b - a)) for a, b in slices(column, size)]
        return pa.concat_arrays(parts) if parts else work(column)

    return run
