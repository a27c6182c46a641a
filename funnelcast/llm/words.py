"""Words and word shingles of whole Arrow string columns, hashed with numpy.

A word is a longest run of bytes other than the space and the control characters 9 to 13, with A-Z
lower-cased. Hashes have 64 bits and are equal in every process, so they may be shuffled and stored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20  # texts are hashed about this many bytes at a time, a longer text by itself
CHUNK_TEXTS = 1 << 10  # and no more texts than this, so that a matrix with a row for each stays small

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[[32, *range(9, 14)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_POWERS = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of the 64-bit values over all others (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values. For hashes, sorting is several times faster than ``numpy.unique``."""
    values = np.sort(values)
    new = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=new[1:])
    return values[new]


def seeds(n: int, salt: int) -> np.ndarray:
    """``n`` fixed pseudo-random 64-bit values."""
    return mix(np.arange(1, n + 1, dtype=np.uint64) * _BASE + np.uint64(salt))


_BYTE_VALUE = np.where(_SEPARATOR, np.uint64(0), seeds(256, 7)[_LOWER])


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, at least ``n`` of each."""
    global _POWERS
    if len(_POWERS[0]) < n:
        made = []
        for base in (_BASE, _BASE_INVERSE):
            steps = np.full(max(n, CHUNK_BYTES), base, np.uint64)
            steps[0] = 1
            made.append(np.multiply.accumulate(steps))
        if n > 8 * CHUNK_BYTES:
            return made[0], made[1]
        _POWERS = (made[0], made[1])
    return _POWERS


def text_chunks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The column's bytes in chunks: first row, bytes, and the offset of each row's text and of the end.

    A null text has no bytes.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    n = len(texts)
    if n == 0:
        return
    _, ends, data = texts.buffers()
    at = np.frombuffer(ends, np.int64, n + 1, texts.offset * 8)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        upto = max(row + 1, min(row + CHUNK_TEXTS, int(np.searchsorted(at, at[row] + CHUNK_BYTES, side="right")) - 1))
        yield row, raw[at[row] : at[upto]], at[row : upto + 1] - at[row]
        row = upto


def word_starts(raw: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Offsets of the first byte of each word. No word spans two texts."""
    solid = ~_SEPARATOR[raw]
    first = solid.copy()
    first[1:] &= ~solid[:-1]
    starts_text = at[:-1][at[:-1] < at[1:]]
    first[starts_text] = solid[starts_text]
    return np.flatnonzero(first)


def span_hashes(raw: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A hash of the bytes from each start to the next one, separators left out."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    power, inverse = _powers(len(raw))
    values = _BYTE_VALUE[raw]
    values *= power[: len(raw)]
    return mix(np.add.reduceat(values, starts) * inverse[starts])


def word_hashes(raw: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word of the chunk, and for each text the index of its first word (and the end)."""
    starts = word_starts(raw, at)
    return span_hashes(raw, starts), np.searchsorted(starts, at)


def shingle_sets(texts: pa.Array, length: int) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its shingles of ``length`` words.

    A text with fewer words has one shingle, its whole word sequence; one without words has none.
    """
    factors = seeds(length, 11) | np.uint64(1)
    for _, raw, at in text_chunks(texts):
        words, first = word_hashes(raw, at)
        joined = np.zeros(max(0, len(words) - length + 1), np.uint64)
        for k in range(length):
            joined += words[k : k + len(joined)] * factors[k]
        joined = mix(joined)
        for a, b in zip(first[:-1], first[1:], strict=True):
            if b - a >= length:
                yield distinct(joined[a : b - length + 1])
            elif b > a:
                yield mix((words[a:b] * factors[: b - a]).sum(keepdims=True) + np.uint64(b - a))
            else:
                yield np.zeros(0, np.uint64)


_PLAIN = np.where(_SEPARATOR, np.uint8(32), _LOWER)


def ngram_bins(raw: np.ndarray, at: np.ndarray, length: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """A bin below 2 ** ``bits`` for every run of ``length`` bytes inside a text, and the text's number.

    A-Z count as lower case and all white space as a space.
    """
    n = max(0, len(raw) - length + 1)
    codes = np.zeros(n, np.uint64)
    letters = _PLAIN[raw]
    for k in range(length):
        codes <<= np.uint64(8)
        codes |= letters[k : k + n]
    bins = ((codes + np.uint64(length)) * _BASE >> np.uint64(64 - bits)).astype(np.int32)
    text = np.repeat(np.arange(len(at) - 1, dtype=np.int32), np.diff(at))
    inside = text[:n] == text[length - 1 : length - 1 + n]
    return bins[inside], text[:n][inside]
