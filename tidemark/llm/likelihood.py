"""Document likelihood under a unigram model over all segmentations into subwords.

A word has many segmentations into pieces of a given vocabulary.  They form a
lattice, and a forward recursion in log space adds up the probabilities of all
of them.  A word known from training is a piece of its own, so the lattice
decides for frequent words by their count and for unseen ones by their parts.

Only distinct words are scored.  The counts of frequent words, a bounded
number, go to every task; all other words are joined to the documents by a
shuffle, in which no key is frequent.
"""

from __future__ import annotations

import functools
import itertools
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.arrays import byte_codes, hash_between, running_sums, span_hashes, text_bytes, text_slices
from tidemark.llm.quality import fold
from tidemark.llm.store import stored, vocabulary_file
from tidemark.tables import read_table

#: Most words whose counts are sent to every task.
FREQUENT = 300_000
WORD_START = "▁"
_EXACT = byte_codes(4)


def words_of(text: str | None) -> list[bytes]:
    """Runs of characters other than ASCII white space, with A to Z in lower case."""
    return (text or "").encode().lower().split()


def count_words(docs: DataFrame, trained: Column) -> DataFrame:
    """Every distinct ``word`` with its number in all documents (``n``) and in the trained ones (``c``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, limit=8 << 20):
                counts = Counter(), Counter()
                for text, train in zip(part.column("text"), part.column("trained").to_pylist(), strict=True):
                    counts[bool(train)].update(words_of(text.as_py()))
                every = list(counts[0].keys() | counts[1].keys())
                c = np.fromiter((counts[1][w] for w in every), np.int64, len(every))
                n = c + np.fromiter((counts[0][w] for w in every), np.int64, len(every))
                yield pa.RecordBatch.from_arrays([pa.array(every, pa.binary()).cast(pa.string()), pa.array(n), pa.array(c)], ["word", "n", "c"])

    counted = docs.select("text", trained.alias("trained")).mapInArrow(run, "word string, n long, c long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"), F.sum("c").alias("c"))


@functools.cache
def worker_pieces(model_path: str):
    """The SentencePiece model of a file, loaded once per Python worker."""
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_file=model_path)


def learn_pieces(words: DataFrame, model_path: str) -> np.ndarray:
    """How often the vocabulary's own segmentation uses each piece, over the distinct words of the training texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = worker_pieces(model_path)
        total = np.zeros(model.get_piece_size(), np.int64)
        for batch in batches:
            ids = model.encode(batch.column("word").to_pylist(), num_threads=1)
            total += np.bincount(list(itertools.chain.from_iterable(ids)), minlength=len(total))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["piece", "n"])

    rows = words.where("c > 0").select("word").mapInArrow(run, "piece long, n long").groupBy("piece").agg(F.sum("n")).collect()
    counts = np.zeros(max([0, *(r[0] for r in rows)]) + 1, np.int64)
    for piece, n in rows:
        counts[piece] = n
    return counts


class Lattice:
    """Log probabilities of pieces, found by the hash of their bytes."""

    def __init__(self, model, counts: np.ndarray):
        n = model.get_piece_size()
        score = np.log(np.pad(counts, (0, n - len(counts))) + 0.1)
        score -= np.log(np.exp(score).sum())
        texts = {}
        for i in range(n):
            if model.is_byte(i):
                texts.setdefault(bytes([int(model.id_to_piece(i)[1:-1], 16)]), []).append(score[i])
            elif not (model.is_control(i) or model.is_unknown(i)):
                texts.setdefault(model.id_to_piece(i).encode(), []).append(score[i])
        pieces = list(texts)
        sizes = np.array([len(p) for p in pieces])
        ends = np.cumsum(sizes)
        keys = span_hashes(np.frombuffer(b"".join(pieces), np.uint8), ends - sizes, ends, _EXACT)
        order = np.argsort(keys)
        self.keys, self.longest = keys[order], int(sizes.max())
        self.scores = np.array([np.logaddexp.reduce(texts[p]) for p in pieces])[order]
        self.begun = np.zeros(1 << 22, bool)  # a filter for beginnings of pieces
        data = np.frombuffer(b"".join(pieces), np.uint8)
        firsts = np.repeat(ends - sizes, sizes)
        self.begun[(span_hashes(data, firsts, np.arange(len(data)) + 1, _EXACT) >> np.uint64(42)).astype(np.int64)] = True

    def __call__(self, words: pa.Array) -> np.ndarray:
        """Natural log of the probability of each word, over all its segmentations."""
        data, edges = text_bytes(pa.compute.binary_join_element_wise(WORD_START, words, ""))
        n, sums = len(data), running_sums(data, _EXACT)
        room = np.repeat(edges[1:], np.diff(edges)) - np.arange(n)
        every = np.arange(n)
        starts, ends, scores = [], [], []
        for size in range(1, self.longest + 1):
            every = every[room[every] >= size]
            key = hash_between(sums, every, every + size)
            open_ = self.begun[(key >> np.uint64(42)).astype(np.int64)]
            every, key = every[open_], key[open_]
            place = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            hit = self.keys[place] == key
            starts.append(every[hit])
            ends.append(every[hit] + size)
            scores.append(self.scores[place[hit]])
        start, end, score = (np.concatenate(x) for x in (starts, ends, scores))
        word = np.searchsorted(edges, start, "right") - 1
        # A word of n bytes has n + 1 nodes; those of all words lie one after the other.
        start, end, depth = start + word, end + word, end - edges[word]
        step = depth * (self.longest + 1) + end - start
        order = np.argsort(step.astype(np.uint16) if step.max(initial=0) < 1 << 16 else step, kind="stable")
        start, end, score, depth, size = start[order], end[order], score[order], depth[order], (end - start)[order]
        total = np.full(n + len(words), -np.inf)
        total[edges[:-1] + np.arange(len(words))] = 0
        # All arcs of one step end at the same depth and have the same length, so they end at different nodes.
        steps = np.flatnonzero(np.r_[True, (np.diff(depth) != 0) | (np.diff(size) != 0), True]) if len(start) else []
        for a, b in zip(steps[:-1], steps[1:], strict=True):
            total[end[a:b]] = np.logaddexp(total[end[a:b]], total[start[a:b]] + score[a:b])
        return total[edges[1:] + np.arange(len(words))]


def score_words(words: DataFrame, model_path: str, pieces: np.ndarray, n: int, types: int, unseen: float) -> DataFrame:
    """``word``, ``n``, ``c``, and its log10 probability in the base model (``base``) and in the lattice (``score``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = Lattice(worker_pieces(model_path), pieces)
        for batch in batches:
            for part in text_slices(batch, "word"):
                c = part.column("c").to_numpy()
                parts = lattice(part.column("word")) + np.log(unseen)
                with np.errstate(divide="ignore"):
                    score = np.logaddexp(parts, np.log((1 - unseen) * c / max(1, n))) / np.log(10)
                yield pa.RecordBatch.from_arrays([part.column("word"), part.column("n"), part.column("c"),
                                                  pa.array(np.log10((c + 1) / (n + types + 1))), pa.array(score)],
                                                 ["word", "n", "c", "base", "score"])

    return words.mapInArrow(run, "word string, n long, c long, base double, score double")


def document_sums(docs: DataFrame, frequent: pa.Table) -> DataFrame:
    """Per document the sums over its frequent words, and all its other words as ``rest``."""
    context = docs.sparkSession.sparkContext
    sent = context.broadcast([frequent.column(c).to_numpy() if c != "word" else frequent.column(c).to_pylist()
                              for c in ("word", "c", "base", "score")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, c, base, score = sent.value
        place = {w.encode(): i for i, w in enumerate(words)}
        values = np.vstack([np.c_[c > 0, base, score], np.zeros(3)])  # the last row is for words that aren't here
        for batch in batches:
            for part in text_slices(batch):
                texts = [words_of(t) for t in part.column("text").to_pylist()]
                sizes = np.array([len(t) for t in texts], np.int64)
                every = [w for t in texts for w in t]
                found = np.fromiter((place.get(w, -1) for w in every), np.int64, len(every))
                edges = np.r_[0, np.cumsum(sizes)]
                sums = np.diff(np.vstack([np.zeros(3), np.cumsum(values[found], axis=0)])[edges], axis=0)
                other = np.flatnonzero(found < 0)
                rest = pa.ListArray.from_arrays(pa.array(np.searchsorted(other, edges), pa.int32()),
                                                pa.array([every[i] for i in other], pa.binary()).cast(pa.string()))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(sizes), *(pa.array(x) for x in sums.T.copy()), rest],
                                                 ["doc_id", "words", "known", "base", "score", "rest"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, words long, known double, base double, score double, rest array<string>")


def text_likelihoods(docs: DataFrame, trained: Column, model_path: str) -> DataFrame:
    """Score every whole text by a model learnt from the documents for which ``trained`` holds.

    A text is its words and one end.  Returns a row per document: ``doc_id``,
    ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (add-one unigram) and ``score``, both log10 probabilities.
    Null texts count as empty and repeated rows as often as they occur; rows
    for which ``trained`` is null are not learnt from.  With nothing to learn
    from, all that is left are the pieces of the vocabulary, equally likely.
    """
    trained = F.coalesce(trained, F.lit(False))
    words = stored(count_words(docs, trained), "word-counts")
    ends = docs.where(trained).count()
    total, types, once = words.agg(F.sum("c"), F.count_if(F.col("c") > 0), F.count_if(F.col("c") == 1)).first()
    n, types = (total or 0) + ends, types + (ends > 0)
    # Words seen once tell how likely a word is that was never seen.
    unseen = min(1.0, max(once, 1) / max(n, 1)) if total else 1.0 if not n else 0.5
    scored = stored(score_words(words, model_path, learn_pieces(words, model_path), n, types, unseen), "word-scores")

    size = F.floor(F.log2("n") * 8)
    limit, room = 0, FREQUENT
    for part, number in scored.groupBy(size.alias("size")).count().orderBy(F.desc("size")).collect():
        room -= number
        if room < 0:
            limit = part + 1
            break
    sums = document_sums(docs, scored.where(size >= limit).drop("n").toArrow())
    sums = stored(sums.withColumn("row", F.monotonically_increasing_id()), "word-sums")
    rest = sums.select("row", F.explode("rest").alias("word")).join(scored, "word").groupBy("row").agg(
        F.count_if(F.col("c") > 0).alias("known2"), F.sum("base").alias("base2"), F.sum("score").alias("score2"))
    end_base, end = np.log10((ends + 1) / (n + types + 1)), np.log10(max((1 - unseen) * ends, 0.5) / max(n, 1))

    def both(column: str) -> Column:
        return F.col(column) + F.coalesce(f"{column}2", F.lit(0))

    return sums.join(rest, "row", "left").select(
        "doc_id", (F.col("words") + 1).alias("n_tokens"), (both("known") + int(ends > 0)).cast("long").alias("n_known"),
        F.lit(n).cast("long").alias("train_tokens"), (both("base") + float(end_base)).alias("base_score"),
        (both("score") + float(end)).alias("score"))


def document_likelihoods(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Score all documents with a model that never saw one seventh of them (``held_out``)."""
    model_path = vocabulary_file("piece_bpe_32k.model", tokenizer_dir)
    held_out = F.coalesce(fold(F.col("doc_id"), 7) == 2, F.lit(False))
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return text_likelihoods(docs, ~held_out, model_path).withColumn("held_out", held_out)
