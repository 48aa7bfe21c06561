"""Hashed word shingles of whole texts, computed for a batch of documents at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WORDS_PER_SHINGLE = 5
# Text bytes hashed at once; a longer document is hashed alone.
BYTES_AT_ONCE = 1 << 19
ROWS_AT_ONCE = 1000
_STEP = 0x9E3779B97F4A7C15

_letters = np.random.Generator(np.random.PCG64(20240430)).integers(1, 1 << 63, 256, dtype=np.uint64)
_letters[ord("A") : ord("Z") + 1] = _letters[ord("a") : ord("z") + 1]
_space = np.zeros(256, bool)
_space[[0x20, *range(0x09, 0x0E)]] = True
_powers: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse, modulo 2**64."""
    if len(_powers.get("up", ())) < n:
        size = max(n, BYTES_AT_ONCE)
        for name, base in (("up", _STEP), ("down", pow(_STEP, -1, 1 << 64))):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[name] = np.cumprod(table, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _word_hashes(text: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word of the joined texts, and the number of words before each text's start."""
    up, down = _power_tables(len(text) + 1)
    inside = np.zeros(len(text) + 2, bool)
    inside[1:-1] = ~_space[text]
    cut = np.zeros(len(text) + 1, bool)
    cut[starts] = True
    first = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
    last = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
    sums = np.zeros(len(text) + 1, np.uint64)
    np.cumsum(_letters[text] * up[: len(text)], out=sums[1:])
    return _mixed((sums[last] - sums[first]) * down[first]), np.searchsorted(first, starts)


def _hash_joined(text: np.ndarray, starts: np.ndarray, k: int) -> list[np.ndarray]:
    words, at = _word_hashes(text, starts)
    up, _ = _power_tables(k)
    runs = np.zeros(max(0, len(words) - k + 1), np.uint64)
    for i in range(k):
        runs += words[i : i + len(runs)] * up[i]
    runs = _mixed(runs)
    out = []
    for a, b in zip(at, [*at[1:], len(words)]):
        if b - a >= k:
            own = np.sort(runs[a : b - k + 1])
            out.append(own[np.append(True, own[1:] != own[:-1])])
        elif b > a:
            whole = np.array([np.sum(words[a:b] * up[: b - a]) + np.uint64(b - a)], np.uint64)
            out.append(_mixed(_mixed(whole)))
        else:
            out.append(runs[:0])
    return out


def few_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches small enough that what is made of their texts takes little memory."""
    for batch in batches:
        for k in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield batch.slice(k, ROWS_AT_ONCE)


def shingle_sets(texts: pa.Array, k: int = WORDS_PER_SHINGLE) -> Iterator[np.ndarray]:
    """For each text, the ascending distinct 64-bit hashes of its runs of ``k`` words.

    A-Z are lower-cased and words are split at ASCII white space. A text of
    fewer than ``k`` words gives one hash of its whole sequence; a text without
    words, or a null one, gives none.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    a = 0
    while a < len(texts):
        b = max(a + 1, int(np.searchsorted(offsets, offsets[a] + BYTES_AT_ONCE, side="right")) - 1)
        b = min(b, len(texts))
        yield from _hash_joined(data[offsets[a] : offsets[b]], offsets[a:b] - offsets[a], k)
        a = b
