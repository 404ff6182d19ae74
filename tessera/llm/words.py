"""Words of whole text batches as NumPy arrays.

A batch of texts is read as the UTF-8 buffer of its Arrow column, so no Python
string is made per document or per word. Word breaks are ASCII bytes, which never
occur inside a multi-byte character.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix64(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values (xor-shift and multiply)."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(32))


_BYTE_CODES = mix64(np.arange(1, 257, dtype=np.uint64))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept between batches."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        step = np.full(max(n, 1 << 16), base, np.uint64)
        step[0] = 1
        have = _powers[base] = np.multiply.accumulate(step)
    return have[:n]


def row_slices(batch: pa.RecordBatch, column: str, max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Consecutive slices of a batch with at most ``max_bytes`` of text each (or one row)."""
    _, offsets = text_buffer(batch.column(column))
    start = 0
    while start < batch.num_rows:
        stop = int(np.searchsorted(offsets, offsets[start] + max_bytes, side="right")) - 1
        stop = min(max(stop, start + 1), batch.num_rows)
        yield batch.slice(start, stop - start)
        start = stop


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and its n+1 offsets; a null text is empty."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset: column.offset + len(column) + 1]
    if not len(offsets):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None else np.zeros(0, np.uint8)
    return data[offsets[0]: offsets[-1]], offsets - offsets[0]


def word_bounds(data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray = WHITE_SPACE):
    """Start and end byte of every word, and for each text the index of its first word (n+1 values)."""
    inside = ~breaks[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    heads = offsets[:-1][offsets[:-1] < offsets[1:]]
    first[heads] = inside[heads]
    tails = heads[1:] - 1
    last[tails] = inside[tails]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def code_sums(codes: np.ndarray) -> np.ndarray:
    """Sums over the first 0, 1, ... codes from which span_hashes() takes the hash of any span. Changes ``codes``."""
    codes *= powers(_BASE, len(codes))
    total = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes, out=total[1:])
    return total


def running_sums(data: np.ndarray, lower: bool = False) -> np.ndarray:
    """The sums for spans of bytes."""
    return code_sums(_BYTE_CODES[_LOWER[data] if lower else data])


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes, equal for equal bytes wherever they stand."""
    value = (sums[ends] - sums[starts]) * powers(_INVERSE, len(sums))[starts]
    return mix64(value + (ends - starts).astype(np.uint64))


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = True) -> np.ndarray:
    """A 64-bit hash of each word, equal for equal words wherever they stand; A-Z count as a-z."""
    return span_hashes(running_sums(data, lower), starts, ends)


def shingle_hashes(words: np.ndarray, first_word: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words inside one text, and each text's first run (n+1 values).

    A text with fewer than ``n`` words gives its whole sequence as one run; one without words gives none.
    """
    counts = np.diff(first_word)
    runs = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
    first_run = np.concatenate([[0], np.cumsum(runs)])
    at = np.arange(first_run[-1]) - np.repeat(first_run[:-1] - first_word[:-1], runs)
    length = np.repeat(np.minimum(counts, n), runs)
    value = np.repeat(mix64(np.minimum(counts, n).astype(np.uint64)), runs)
    for k in range(n):
        inside = k < length
        step = mix64(value * np.uint64(0x2545F4914F6CDD1D) + words[np.minimum(at + k, max(len(words) - 1, 0))]) if len(words) else value
        value = np.where(inside, step, value)
    return value, first_run
