"""Fingerprints of documents as homomorphic multiset hashes of their paragraphs.

Every paragraph is hashed to a wide vector, and a text's fingerprint is the
sum of its paragraphs' vectors, each number modulo a power of two.  So the
order of paragraphs does not matter, and adding or deleting one means adding
or subtracting its vector.

A vector has two parts: four random 64-bit numbers, which make equal
fingerprints mean equal paragraphs, and 64 numbers of 32 bits in which each
pair of neighbouring words votes +1 or -1, which keep an angle between
fingerprints that tells how much two texts share.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.arrays import WORD_BYTES, byte_codes, mix, shingles, span_hashes, spans, text_bytes, text_slices

STRONG, VOTES = 4, 64
_EXACT = [byte_codes(2), byte_codes(3)]


def paragraph_sums(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The strong part and the votes of every text; paragraphs are its non-empty lines."""
    data, edges = text_bytes(column)
    strong, votes = np.zeros((len(column), STRONG), np.uint64), np.zeros((len(column), VOTES), np.int32)
    starts, ends, text = spans(data != ord("\n"), edges)
    if not len(starts):
        return strong, votes
    first, second = (span_hashes(data, starts, ends, codes) for codes in _EXACT)
    heads = np.flatnonzero(np.r_[True, text[1:] != text[:-1]])
    for k in range(STRONG):
        strong[text[heads], k] = np.add.reduceat(mix(first + mix(second + np.uint64(k))), heads)
    word_starts, word_ends, _ = spans(WORD_BYTES[data], edges)
    paragraph = np.searchsorted(starts, word_starts, "right") - 1  # word pairs stay within one
    pairs, paragraph = shingles(span_hashes(data, word_starts, word_ends), paragraph, 2)
    if len(pairs):
        text = text[paragraph]
        heads = np.flatnonzero(np.r_[True, text[1:] != text[:-1]])
        ones = np.add.reduceat(np.unpackbits(pairs.view(np.uint8).reshape(-1, 8), axis=1), heads, axis=0, dtype=np.int32)
        votes[text[heads]] = 2 * ones - np.diff(np.r_[heads, len(text)])[:, None]
    return strong, votes


def write(strong: np.ndarray, votes: np.ndarray) -> list[str]:
    return [base64.b64encode(a.tobytes() + b.tobytes()).decode() for a, b in zip(strong, votes, strict=True)]


def read(fingerprints: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """The two parts of each fingerprint; null reads as that of no paragraph."""
    size = STRONG * 8 + VOTES * 4
    rows = np.frombuffer(b"".join(base64.b64decode(x) if x else bytes(size) for x in fingerprints), np.uint8).reshape(-1, size)
    return rows[:, :STRONG * 8].copy().view(np.uint64), rows[:, STRONG * 8:].copy().view(np.int32)


def fingerprint(docs: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """Add the fingerprint of each whole text, as text in base 64.

    Null and empty texts have the fingerprint of no paragraph, which is all
    zeros.  A column already named so is replaced.
    """
    kept = [c for c in docs.columns if c != name]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, text):
                made = pa.array(write(*paragraph_sums(part.column(text))), pa.string())
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), made], [*kept, name])

    return docs.mapInArrow(run, T.StructType([*(docs.schema[c] for c in kept), T.StructField(name, T.StringType())]))


@F.pandas_udf(T.StringType())
def insert(whole: pd.Series, added: pd.Series) -> pd.Series:
    """The fingerprint of a text after the paragraphs of another fingerprint were added."""
    (a, b), (c, d) = read(whole), read(added)
    return pd.Series(write(a + c, b + d))


@F.pandas_udf(T.StringType())
def delete(whole: pd.Series, removed: pd.Series) -> pd.Series:
    """The fingerprint of a text after the paragraphs of another fingerprint were deleted."""
    (a, b), (c, d) = read(whole), read(removed)
    return pd.Series(write(a - c, b - d))


@F.pandas_udf(T.DoubleType())
def likeness(left: pd.Series, right: pd.Series) -> pd.Series:
    """How much two texts share, from 0 to 1, estimated from their fingerprints; equal ones give 1, null ones null."""
    known = (left.notna() & right.notna()).to_numpy()
    (a, b), (c, d) = read(left[known]), read(right[known])
    b, d = b.astype(float), d.astype(float)
    sizes = np.sqrt((b * b).sum(1) * (d * d).sum(1))
    close = np.clip((b * d).sum(1) / np.maximum(sizes, 1), 0, 1)
    out = np.full(len(known), np.nan)
    out[known] = np.where((a == c).all(1), 1.0, close)
    return pd.Series(out).astype(object).where(known, None)
