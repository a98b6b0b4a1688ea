"""Words of Arrow text columns as 64-bit hashes, computed for many texts at once.

A word is a run of bytes other than space and ``\\t \\n \\v \\f \\r``; A-Z count as a-z.
Each word's hash is a polynomial over random byte values modulo 2**64, followed by a bit mix.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2_000_000
WHITE_SPACE = b" \t\n\x0b\x0c\r"
_BASE = 0x9E3779B97F4A7C15
_U64 = np.uint64

_is_word = np.ones(256, bool)
_is_word[list(WHITE_SPACE)] = False
_value = np.random.Generator(np.random.PCG64(20240229)).integers(1, 2**63, 256, dtype=_U64) * _U64(2) + _U64(1)
_value[65:91] = _value[97:123]
_value[~_is_word] = 0
_INVERSE = pow(_BASE, -1, 2**64)


def _powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64, made for each use: a Python worker that is kept does not hold them."""
    low = np.full(min(n, 4096), base, _U64)
    low[:1] = 1
    low = np.multiply.accumulate(low)
    high = np.full(-(-n // 4096), pow(base, 4096, 2**64), _U64)
    high[:1] = 1
    return np.multiply.outer(np.multiply.accumulate(high), low).ravel()[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of a 64-bit hash over all others (one-to-one)."""
    h = (h ^ (h >> _U64(32))) * _U64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> _U64(29))) * _U64(0xBF58476D1CE4E5B9)
    return h ^ (h >> _U64(32))


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, and where each text begins and the last one ends; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data is not None else np.zeros(0, np.uint8)
    return data, at - at[0]


def slices(table: pa.RecordBatch, column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold about ``size`` bytes, or one longer text."""
    lengths = pc.fill_null(pc.binary_length(table.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(lengths, dtype=np.int64)
    begin = 0
    while begin < table.num_rows:
        before = ends[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(ends, before + size, "right")))
        yield table.slice(begin, end - begin)
        begin = end


def word_starts(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word begins in ``data``; and the index of each text's first word, with the total at the end."""
    word = _is_word[data]
    start = word.copy()
    start[1:] &= ~word[:-1]
    heads = at[:-1][at[:-1] < len(data)]
    start[heads] = word[heads]
    begins = np.flatnonzero(start)
    return begins, np.searchsorted(begins, at)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of every text, in order; and the index of each text's first word."""
    data, at = utf8(texts)
    begins, first = word_starts(data, at)
    if not len(begins):
        return np.zeros(0, _U64), first
    sums = np.add.reduceat(_value[data] * _powers(_BASE, len(data)), begins)
    return mix(sums * _powers(_INVERSE, len(data))[begins]), first


def shingles(hashes: np.ndarray, words: int) -> np.ndarray:
    """Sorted distinct hashes of one text's runs of ``words`` words; a shorter text is one run, no word gives none."""
    if not len(hashes):
        return hashes
    words = min(words, len(hashes))
    runs = np.zeros(len(hashes) - words + 1, _U64)
    for k in range(words):
        runs = runs * _U64(_BASE) + hashes[k:k + len(runs)]
    return np.unique(mix(runs))


def add_counts(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sum up the counts of equal keys."""
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    heads = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else order
    return keys[heads], np.add.reduceat(counts, heads) if len(heads) else counts
