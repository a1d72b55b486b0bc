"""Language identification by cross-parsing against suffix automata.

A text is cut greedily into the longest phrases that occur in a sample of a
language.  The closer the language, the longer the phrases.  They also get
longer with the logarithm of the sample's length, so the number of phrases is
normalised by it: a phrase costs as many bits as it takes to name its place in
the sample.  The language in which a text costs the fewest bits wins.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.arrays import text_bytes, text_slices
from tidemark.llm.quality import fold
from tidemark.tables import read_table

#: Documents to learn a language from, at most; they are learnt whole.
SAMPLE_DOCUMENTS = 32
#: Characters of the documents that are taken first.  If there are none, the shortest of the longer ones are.
SAMPLE_CHARS = (300, 1000)
BLOCK = 512

#: One symbol for all that isn't a letter, one per ASCII letter whatever its case, one per byte of longer characters.
_SYMBOL = np.zeros(256, np.int64)
_SYMBOL[65:91] = _SYMBOL[97:123] = np.arange(1, 27)
_SYMBOL[128:] = np.arange(27, 155)


def letters(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The symbols of all texts, runs of other characters as one, and where each text begins and ends."""
    data, edges = text_bytes(column)
    symbols = _SYMBOL[data]
    keep = np.ones(len(symbols), bool)
    keep[1:] = (symbols[1:] != 0) | (symbols[:-1] != 0)
    return symbols[keep], np.r_[0, np.cumsum(keep)][edges]


def suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that knows every phrase of a text; state 0 is the start."""
    moves: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for c in symbols:
        new, p = len(moves), last
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        while p >= 0 and c not in moves[p]:
            moves[p][c] = new
            p = link[p]
        if p >= 0:
            q = moves[p][c]
            if length[q] == length[p] + 1:
                link[new] = q
            else:
                copy = len(moves)
                moves.append(dict(moves[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                link[q] = link[new] = copy
                while p >= 0 and moves[p].get(c) == q:
                    moves[p][c] = copy
                    p = link[p]
        last = new
    return moves


class Parser:
    """Counts the phrases that texts need in each language.

    All automata lie in one table: for a state and a symbol it has the next
    state, doubled, plus 1 where a new phrase begins.
    """

    def __init__(self, samples: tuple[tuple[str, str], ...]):
        self.languages = [language for language, _ in samples]
        texts = [letters(pa.array([text]))[0] for _, text in samples]
        used = np.unique(np.concatenate([[0], *texts]))
        # Symbols that no sample has share the last but one column; the last one ends a text.
        self.column = np.full(155, len(used))
        self.column[used] = np.arange(len(used))
        self.width, tables, self.starts, size = len(used) + 2, [], [], 0
        for text in texts:
            moves = suffix_automaton(self.column[text].tolist())
            table = np.zeros((len(moves), self.width), np.int64)
            for c, state in moves[0].items():
                table[0, c] = state
            table[:] = (table[0] + size) * 2 + 1
            states = np.array([(s, c, to) for s, row in enumerate(moves) for c, to in row.items()], np.int64).reshape(-1, 3)
            table[states[:, 0], states[:, 1]] = (states[:, 2] + size) * 2
            table[:, -1] = (np.arange(len(moves)) + size) * 2
            tables.append(table)
            self.starts.append(size)
            size += len(moves)
        self.table = np.concatenate(tables).astype(np.int32).ravel()
        self.bits = np.log(np.array([max(2, len(text)) for text in texts]))

    def costs(self, column: pa.Array) -> np.ndarray:
        """The normalised number of phrases: one row per text, one column per language."""
        return self.phrases(column) * self.bits

    def phrases(self, column: pa.Array) -> np.ndarray:
        """The number of phrases.  Texts are parsed in blocks, so that many advance together."""
        symbols, edges = letters(column)
        blocks = -(-np.diff(edges) // BLOCK)
        heads, text = np.cumsum(blocks) - blocks, np.repeat(np.arange(len(blocks)), blocks)
        place = np.arange(len(symbols)) - np.repeat(edges[:-1], np.diff(edges))
        lane = np.repeat(heads, np.diff(edges)) + place // BLOCK
        grid = np.full((BLOCK, len(text)), self.width - 1, np.int32)
        grid[place % BLOCK, lane] = self.column[symbols]
        state = np.repeat(np.array(self.starts, np.int32)[:, None], len(text), 1)
        count = np.zeros(state.shape, np.int32)
        for row in grid:
            step = self.table[state * np.int32(self.width) + row]
            count += step & 1
            state = step >> 1
        total = np.zeros((len(column), len(self.languages)))
        np.add.at(total, text, count.T + 1)
        return total


@functools.lru_cache(maxsize=2)
def worker_parser(samples: tuple[tuple[str, str], ...]) -> Parser:
    """The parser of some samples, built once per Python worker."""
    return Parser(samples)


def language_samples(docs: DataFrame, documents: int = SAMPLE_DOCUMENTS, chars: tuple[int, int] = SAMPLE_CHARS) -> tuple[tuple[str, str], ...]:
    """For each language the whole texts of up to ``documents`` documents, picked by their length and a hash of their text."""
    size, (least, most) = F.char_length("text"), chars
    # Fitting lengths are alike, then come longer texts, the shortest first, and last those that are too short to teach much.
    order = F.struct((size < least).alias("short"), F.greatest(size, F.lit(most)).alias("size"), F.hash("text").alias("order"), F.col("text"))
    picked = (docs.where("lang is not null and text is not null").groupBy("lang", F.pmod(F.xxhash64("text"), F.lit(documents)).alias("part"))
              .agg(F.min(order).alias("x")))
    found: dict[str, list[str]] = {}
    for row in picked.select("lang", "x.text").orderBy("lang", "part").collect():
        found.setdefault(row["lang"], []).append(row["text"])
    return tuple((language, "\n".join(texts)) for language, texts in found.items())


def identify_language(docs: DataFrame, samples: tuple[tuple[str, str], ...], text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and its ``score``, the language's share of the likelihood of all.

    Whole texts are read.  Ties go to the first language by name.  Null texts
    and texts without a letter are ``und`` with score 0, as is every text if
    there are no samples.  Columns already named so are replaced.
    """
    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, text):
                column = part.column(text)
                names, scores = ["und"] * len(column), np.zeros(len(column))
                if samples:
                    parser = worker_parser(samples)
                    costs = parser.costs(column)
                    best = costs.argmin(1)
                    weights = np.exp(costs.min(1, keepdims=True) - costs)
                    known = _has_letter(column)
                    scores = np.where(known, 1 / weights.sum(1), 0)
                    names = [parser.languages[b] if k else "und" for b, k in zip(best, known, strict=True)]
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                                 [*kept, "lang_pred", "score"])

    return docs.mapInArrow(run, T.StructType([*(docs.schema[c] for c in kept), T.StructField("lang_pred", T.StringType()),
                                              T.StructField("score", T.DoubleType())]))


def _has_letter(column: pa.Array) -> np.ndarray:
    data, edges = text_bytes(column)
    ascii_letters = np.r_[0, np.cumsum((_SYMBOL[data] > 0) & (data < 128))][edges]
    known = np.diff(ascii_letters) > 0
    for i in np.flatnonzero(~known):
        known[i] = any(c.isalpha() for c in column[int(i)].as_py() or "")
    return known


def language_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Predict the language of all documents, having learnt from two thirds of them (``held_out`` marks the rest)."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    samples = language_samples(docs.where(fold(F.col("doc_id"), 3) != 1))
    return identify_language(docs.select("doc_id", "text"), samples).select(
        "doc_id", F.coalesce(fold(F.col("doc_id"), 3) == 1, F.lit(False)).alias("held_out"), "lang_pred", "score")
