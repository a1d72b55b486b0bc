"""Vectorized helpers over the texts of an Arrow batch: bytes, words and word shingles.

Tasks hand these functions a few megabytes of text at a time (``text_slices``),
so memory stays bounded however many rows a batch holds.  A single text is
never cut: one longer than the slice size is handled alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0xD6E8FEB86659FD93
_INVERSE = pow(_BASE, -1, 2**64)

#: Letters and digits of ASCII, upper-case read as lower-case, and every byte of longer characters.
WORD_BYTES = np.zeros(256, bool)
WORD_BYTES[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits."""
    x = np.asarray(x, np.uint64) + _STEP
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_codes(seed: int, fold_case: bool = False) -> np.ndarray:
    """A random number for each byte, from which spans are hashed; upper-case ASCII letters may count as lower-case."""
    codes = mix(np.arange(256, dtype=np.uint64) + np.uint64(seed << 8))
    if fold_case:
        codes[65:91] = codes[97:123]
    return codes


FOLDED = byte_codes(1, fold_case=True)
_powers: dict[int, np.ndarray] = {}


def _power_row(base: int, n: int) -> np.ndarray:
    """1, base, base^2, ... modulo 2^64; kept per process and grown on demand."""
    if len(_powers.get(base, ())) < n:
        row = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        row[0] = 1
        _powers[base] = np.multiply.accumulate(row)
    return _powers[base][:n]


def text_slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Runs of rows holding about ``limit`` bytes of text each, one row at least."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
        yield batch.slice(start, stop - start)
        start = stop


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a text column in one array, and where each text begins and ends; null reads as empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    edges = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or edges[-1] == edges[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[edges[0]:edges[-1]], edges - edges[0]


def spans(inside: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of each run of marked bytes; runs never cross from one text to the next."""
    if not len(inside):
        none = np.zeros(0, np.int64)
        return none, none, none
    first, last = edges[:-1], edges[1:] - 1
    first, last = first[first < len(inside)], last[last >= 0]
    before, after = np.empty_like(inside), np.empty_like(inside)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    before[first], after[last] = False, False
    before[0], after[-1] = False, False
    starts = np.flatnonzero(inside & ~before)
    return starts, np.flatnonzero(inside & ~after) + 1, np.searchsorted(edges, starts, "right") - 1


def running_sums(data: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Sums from which the hash of any span of the bytes follows."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(codes[data] * _power_row(_BASE, len(data)), out=sums[1:])
    return sums


def hash_between(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte spans, the same wherever a span stands."""
    return mix((sums[ends] - sums[starts]) * _power_row(_INVERSE, len(sums))[starts] + (ends - starts).astype(np.uint64))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray = FOLDED) -> np.ndarray:
    """64-bit hashes of byte spans; ASCII case is ignored unless ``codes`` tell it."""
    return hash_between(running_sums(data, codes), starts, ends)


def hashed_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text number of every word, in order; words are runs of ``WORD_BYTES``."""
    data, edges = text_bytes(column)
    starts, ends, text = spans(WORD_BYTES[data], edges)
    return span_hashes(data, starts, ends), text


def shingles(words: np.ndarray, text: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text number of every run of ``size`` words; a shorter text is one shingle of all its words."""
    n = len(words)
    if not n:
        return words, text
    hashes, whole = np.zeros(n, np.uint64), np.ones(n, bool)
    for k in range(size):
        same = np.zeros(n, bool)
        same[:n - k] = text[:n - k] == text[k:]
        part = np.zeros(n, np.uint64)
        part[:n - k] = mix(words[k:] + np.uint64(k))
        hashes += np.where(same, part, np.uint64(0))
        whole = same
    first = np.ones(n, bool)
    first[1:] = text[1:] != text[:-1]
    keep = whole | first
    return mix(hashes[keep]), text[keep]


def gather(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions start, start+1, ... of many runs, one run after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)
