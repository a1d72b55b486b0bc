"""Alignment of the tokens that two tokenizers make of the same texts.

Both token lists of a text end at byte offsets.  Merging the two sorted lists
of ends gives every overlap between a token of one and a token of the other,
and each offset where both end closes a group of tokens that stand for the
same bytes.  The merge is cut into pieces of equal work by binary searches
along its diagonals, so memory stays bounded however long a text is; a group
that spans several pieces is put together from their cuts.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm import bpe
from tidemark.llm.arrays import gather, text_bytes, text_slices
from tidemark.llm.store import stored, vocabulary_file
from tidemark.tables import read_table

SLICE_BYTES = 256 << 10
PIECE_ENDS = 1 << 16


class Tokens:
    """The bytes of every token of a vocabulary, in one array."""

    def __init__(self, spelled: list[bytes]):
        self.lengths = np.fromiter(map(len, spelled), np.int64, len(spelled))
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(spelled), np.uint8)
        self.digits = np.array([str(i).encode() for i in range(len(spelled))])

    def spell(self, ids: np.ndarray, counts: np.ndarray, data: np.ndarray, edges: np.ndarray) -> np.ndarray:
        """Which texts their tokens spell byte for byte; text k is ``data[edges[k]:edges[k + 1]]``."""
        text = np.repeat(np.arange(len(counts)), counts)
        sizes = np.bincount(text, self.lengths[ids], len(counts)).astype(np.int64)
        same = sizes == np.diff(edges)
        ids = ids[same[text]]
        wrong = self.bytes[gather(self.starts[ids], self.lengths[ids])] != data[np.repeat(same, np.diff(edges))]
        among = np.searchsorted(np.cumsum(sizes[same]), np.flatnonzero(wrong), "right")
        same[np.flatnonzero(same)[among]] = False
        return same


class ByteTokenizer(Tokens):
    """A byte-level BPE vocabulary; the strings of its special tokens are ordinary text."""

    def __init__(self, path: str):
        known = bpe.worker_vocabulary(path)
        spelled = [known.bytes[s:s + n].tobytes() for s, n in zip(known.starts, known.lengths, strict=True)]
        super().__init__(spelled)
        special = set(known.special.values())
        self.fast = tiktoken.Encoding("byte-level", pat_str=bpe.WORDS.pattern, special_tokens={},
                                      mergeable_ranks={b: i for i, b in enumerate(spelled) if b and i not in special})

        self.steady = bpe.Encoder(known)
        self.steady.special = regex.compile(r"(?!)")

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [self._encode(f" {text}") for text in texts]

    def _encode(self, text: str) -> np.ndarray:
        try:
            return self.fast.encode_to_numpy(text)
        except ValueError:  # its pattern matching gives up on very long runs of white space
            return self.steady([text]).flatten().to_numpy()


class PieceTokenizer(Tokens):
    """A sentencepiece model, which itself puts a space before each text.

    No piece goes on after a space that follows other characters, so words
    with one space before each have the same pieces in every text.  They are
    encoded once and remembered, up to ``REMEMBERED`` characters.
    """

    REMEMBERED = 4_000_000

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = map(self.model.id_to_piece, range(self.model.vocab_size()))
        super().__init__([bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode()
                          for i, p in enumerate(pieces)])
        self.by_word = not any("▁" in self.model.id_to_piece(i).lstrip("▁") for i in range(self.model.vocab_size()))
        self.forget()

    def forget(self) -> None:
        self.codes: defaultdict[str, int] = defaultdict(itertools.count().__next__)
        self.ids, self.counts, self.characters = np.zeros(0, np.int64), np.zeros(0, np.int64), 0

    def learn(self) -> None:
        fresh = list(itertools.islice(self.codes, len(self.counts), None))
        found = self.model.encode(fresh, num_threads=1)
        self.ids = np.concatenate([self.ids, np.fromiter(itertools.chain.from_iterable(found), np.int64)])
        self.counts = np.concatenate([self.counts, np.fromiter(map(len, found), np.int64, len(found))])
        self.characters += sum(map(len, fresh))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        if self.characters > self.REMEMBERED:
            self.forget()
        words = [text.split(" ") for text in texts]
        whole = [not self.by_word or "" in each for each in words]  # runs of spaces have pieces of their own
        coded = [None if w else np.fromiter(map(self.codes.__getitem__, each), np.int64, len(each)) for w, each in zip(whole, words, strict=True)]
        self.learn()
        starts = np.cumsum(self.counts) - self.counts
        return [np.array(self.model.encode(text), np.int64) if c is None else self.ids[gather(starts[c], self.counts[c])]
                for text, c in zip(texts, coded, strict=True)]


@functools.cache
def worker_tokenizers(byte_path: str, piece_path: str) -> tuple[ByteTokenizer, PieceTokenizer]:
    """Both tokenizers, read once per Python worker."""
    return ByteTokenizer(byte_path), PieceTokenizer(piece_path)


def piece_starts(a: np.ndarray, b: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Where each piece of ``size`` merged ends begins in both sorted lists, and where the last one ends.

    On the diagonal of d merged ends, a binary search finds how many of them come from ``a``; of equal ends, that of ``a`` is first.
    """
    diagonal = np.append(np.arange(0, len(a) + len(b), size), len(a) + len(b))
    low, high = np.maximum(diagonal - len(b), 0), np.minimum(diagonal, len(a))
    while (searched := np.flatnonzero(low < high)).size:
        middle = (low[searched] + high[searched]) // 2
        earlier = a[middle] <= b[diagonal[searched] - middle - 1]
        low[searched[earlier]] = middle[earlier] + 1
        high[searched[~earlier]] = middle[~earlier]
    return low, diagonal - low


def merge_ends(a: np.ndarray, b: np.ndarray, size: int = PIECE_ENDS) -> tuple[np.ndarray, np.ndarray]:
    """Overlaps and cuts of two tokenizations of the same bytes, given the sorted ends of their tokens.

    Overlaps are the pairs of token numbers that share a byte; cuts are the
    numbers of tokens that have ended wherever both have one end.
    """
    from_a, from_b = piece_starts(a, b, size)
    overlaps, cuts = [np.zeros((2, 0), np.int64)], [np.zeros((2, 0), np.int64)]
    for i, i_end, j, j_end in zip(from_a, from_a[1:], from_b, from_b[1:]):
        ends = np.concatenate([a[i:i_end], b[j:j_end]])
        order = np.argsort(ends, kind="stable")
        ends, of_a = ends[order], order < i_end - i
        ended = np.empty((2, len(ends)), np.int64)  # tokens of each list that ended before
        ended[0] = i + np.cumsum(of_a) - of_a
        ended[1] = i + j + np.arange(len(ends)) - ended[0]
        both = np.empty(len(ends), bool)
        both[1:] = ends[1:] == ends[:-1]
        both[0] = i > 0 and ends[0] == a[i - 1]  # the piece before has the other end of this cut
        overlaps.append(ended[:, ~both])
        cuts.append(ended[:, both] + [[0], [1]])
    return np.concatenate(overlaps, axis=1), np.concatenate(cuts, axis=1)


@dataclass
class Alignment:
    """Aligned texts: ids and text number of all tokens of each tokenizer, overlapping token pairs, and cuts."""

    ids: tuple[np.ndarray, np.ndarray]
    texts: tuple[np.ndarray, np.ndarray]
    overlaps: np.ndarray
    cuts: np.ndarray

    def groups_of_text(self) -> np.ndarray:
        """The text number of each group."""
        return self.texts[0][self.cuts[0] - 1]


def align_texts(column: pa.Array, tokenizers: tuple[Tokens, Tokens]) -> Alignment:
    """Tokens, overlaps and groups of all texts of a column; texts that either one does not spell exactly have none."""
    texts = column.to_pylist()
    data, edges = text_bytes(pa.array([f" {t}" if t else None for t in texts], pa.large_string()))
    ids, counts = [], []
    right = np.diff(edges) > 0
    for tokenizer in tokenizers:
        each = tokenizer.encode([t or "" for t in texts])
        each = [x if ok else x[:0] for x, ok in zip(each, right, strict=True)]
        counts.append(np.fromiter(map(len, each), np.int64, len(each)))
        ids.append(np.concatenate([np.zeros(0, np.int64), *each]).astype(np.int64))
    for tokenizer, own, n in zip(tokenizers, ids, counts, strict=True):
        right = right & tokenizer.spell(own, n, data, edges)
    of_text = [np.repeat(np.arange(len(texts)), n) for n in counts]
    ids = [own[right[text]] for own, text in zip(ids, of_text, strict=True)]
    of_text = [text[right[text]] for text in of_text]
    ends = [np.cumsum(t.lengths[own]) for t, own in zip(tokenizers, ids, strict=True)]
    return Alignment(tuple(ids), tuple(of_text), *merge_ends(*ends))


def written_groups(found: Alignment, tokenizers: tuple[Tokens, Tokens], n_texts: int) -> list[bytes]:
    """The groups of each text as ``a1,a2|b1;a3|b2,b3``: decimal ids of both tokenizers in order."""
    sizes = np.diff(found.cuts, axis=1, prepend=0)
    before = np.stack([found.cuts[1] - sizes[1], found.cuts[0]])  # tokens of the other list written before a group's own
    places = [np.arange(len(own)) + np.repeat(b, n) for own, b, n in zip(found.ids, before, sizes, strict=True)]
    width = max(t.digits.itemsize for t in tokenizers)
    out = np.zeros((sum(map(len, found.ids)), width + 1), np.uint8)
    text = np.zeros(len(out), np.int64)
    for t, own, place, of_text in zip(tokenizers, found.ids, places, found.texts, strict=True):
        out[place, :t.digits.itemsize] = t.digits.view(np.uint8).reshape(-1, t.digits.itemsize)[own]
        text[place] = of_text
    out[:, width] = ord(",")
    for k, mark in enumerate("|;"):
        out[places[k][found.cuts[k] - 1], width] = ord(mark)
    sizes = np.bincount(text, np.count_nonzero(out, axis=1), n_texts).astype(np.int64)
    data, ends = out[out != 0].tobytes(), np.cumsum(sizes)
    return [data[end - n:end - 1] if n else b"" for end, n in zip(ends, sizes, strict=True)]


def _lists(values: np.ndarray, of_text: np.ndarray, n_texts: int, kind: pa.DataType = pa.int32()) -> pa.ListArray:
    edges = np.searchsorted(of_text, np.arange(n_texts + 1))
    return pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(values, kind))


def _paths(folder: str | None) -> tuple[str, str]:
    return vocabulary_file("byte_bpe_50k.json", folder), vocabulary_file("piece_bpe_32k.model", folder)


def align(docs: DataFrame, tokenizer_dir: str | None = None, text: str = "text") -> DataFrame:
    """Add ``alignment`` to each row: the token ids of both tokenizers, and how many of each have ended at every cut.

    ``a_ids`` are those of the byte-level vocabulary, ``b_ids`` those of the
    piece model.  Group k has the tokens from ``a_ends[k - 1]`` to ``a_ends[k]``
    and from ``b_ends[k - 1]`` to ``b_ends[k]``.  Null and empty texts have empty
    lists, and so have texts that one of the tokenizers does not spell exactly,
    such as those with U+2581.  Repeated rows are kept, and a column already
    called ``alignment`` is replaced.
    """
    kept, paths = [c for c in docs.columns if c != "alignment"], _paths(tokenizer_dir)
    names = ["a_ids", "b_ids", "a_ends", "b_ends"]
    added = T.StructField("alignment", T.StructType([T.StructField(n, T.ArrayType(T.IntegerType())) for n in names]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, text, SLICE_BYTES):
                found, n = align_texts(part.column(text), worker_tokenizers(*paths)), part.num_rows
                groups = found.groups_of_text()
                first = [np.searchsorted(t, groups) for t in found.texts]
                lists = [_lists(i, t, n) for i, t in zip(found.ids, found.texts, strict=True)]
                lists += [_lists(c - f, groups, n) for c, f in zip(found.cuts, first, strict=True)]
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), pa.StructArray.from_arrays(lists, names)],
                                                 [*kept, "alignment"])

    return docs.mapInArrow(run, T.StructType([*(docs.schema[c] for c in kept), added]))


def _measured(docs: DataFrame, paths: tuple[str, str], n_b: int, pair_type: T.DataType) -> DataFrame:
    """Per document the sizes and digest of its alignment, its distinct pairs of linked ids, and how often each occurs."""
    schema = T.StructType([T.StructField("doc_id", T.LongType()), *(T.StructField(c, T.LongType()) for c in (
        "n_a", "n_b", "n_groups", "n_links")), T.StructField("groups_sha256", T.StringType()),
        T.StructField("pairs", T.ArrayType(pair_type)), T.StructField("times", T.ArrayType(T.IntegerType()))])
    arrow_type = pa.int32() if pair_type == T.IntegerType() else pa.int64()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = worker_tokenizers(*paths)
        span = len(tokenizers[0].lengths) * n_b
        for batch in batches:
            for part in text_slices(batch, "text", SLICE_BYTES):
                n, found = part.num_rows, align_texts(part.column("text"), tokenizers)
                (a, b), of_link = found.overlaps, found.texts[0][found.overlaps[0]]
                keys, times = np.unique(of_link * span + found.ids[0][a] * n_b + found.ids[1][b], return_counts=True)
                counts = [np.bincount(x, minlength=n) for x in (*found.texts, found.groups_of_text(), of_link)]
                digests = [hashlib.sha256(x).hexdigest() if x else "" for x in written_groups(found, tokenizers, n)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").cast(pa.int64()), *(pa.array(c, pa.int64()) for c in counts), pa.array(digests, pa.string()),
                     _lists(keys % span, keys // span, n, arrow_type), _lists(times, keys // span, n)], schema.names)

    return docs.mapInArrow(run, schema)


def pair_counts(measured: DataFrame, n_b: int) -> DataFrame:
    """In how many documents each pair of ids is linked, and whether that is the most for its first id."""
    counted = measured.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("docs"))
    # One first id has at most as many pairs as the other vocabulary has tokens.
    same = Window.partitionBy(F.floor(F.col("pair") / n_b))
    return counted.withColumn("best", F.col("docs") == F.max("docs").over(same))


def _look_up(measured: DataFrame, counts: DataFrame, kept: list[str]) -> DataFrame:
    """Sums over each document's links, the counts being sent to all tasks as sorted arrays."""
    table = counts.orderBy("pair").toPandas()
    sent = measured.sparkSession.sparkContext.broadcast(
        (table["pair"].to_numpy(), table["docs"].to_numpy(), table["best"].to_numpy()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, docs, best = sent.value
        for batch in batches:
            pairs, times = (batch.column(c).flatten().to_numpy(zero_copy_only=False) for c in ("pairs", "times"))
            at = np.searchsorted(known, pairs)
            edges = np.r_[0, np.cumsum(batch.column("pairs").value_lengths().to_numpy(zero_copy_only=False))]
            sums = [np.diff(np.r_[0, np.cumsum(x[at] * times.astype(np.int64))][edges]) for x in (best, docs)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *(pa.array(s, pa.int64()) for s in sums)],
                                             [*kept, "n_best", "count_sum"])

    return measured.mapInArrow(run, T.StructType([*(measured.schema[c] for c in kept), T.StructField("n_best", T.LongType()),
                                                  T.StructField("count_sum", T.LongType())]))


def _join(measured: DataFrame, counts: DataFrame, kept: list[str]) -> DataFrame:
    """The same sums by a join, for vocabularies whose pairs are too many to send."""
    keyed = stored(measured.withColumn("row", F.monotonically_increasing_id()), "alignment-rows")
    links = keyed.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("x")).select("row", F.col("x.pairs").alias("pair"), "x.times")
    sums = links.join(counts, "pair").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("docs") * F.col("times")).alias("count_sum"))
    return keyed.join(sums, "row", "left").select(*kept, *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_best", "count_sum")))


def alignment_report(docs: DataFrame, tokenizer_dir: str | None = None, sent_pairs: int = 4_000_000) -> DataFrame:
    """How the tokens of both tokenizers align in each document, and how usual its links are in all documents.

    Per row of ``docs``: numbers of tokens, groups and links; how many links
    are among the most widespread of their byte-level id (``n_best``); the
    summed number of documents that hold each link's pair of ids
    (``count_sum``); and the SHA-256 digest of its groups.  A document without
    tokens (see ``align``) has zeros and an empty digest.  Repeated rows count
    as documents of their own.  The pair counts are sent to all tasks if there
    are at most ``sent_pairs`` (17 bytes each), else joined.
    """
    paths = _paths(tokenizer_dir)
    n_a, n_b = (len(t.lengths) for t in worker_tokenizers(*paths))
    pair_type = T.IntegerType() if n_a * n_b < 2**31 else T.LongType()
    measured = stored(_measured(docs.select("doc_id", "text"), paths, n_b, pair_type), "alignment")
    counts = stored(pair_counts(measured, n_b), "pair-counts")
    kept = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
    return (_look_up if counts.count() <= sent_pairs else _join)(measured, counts, kept)


def document_alignments(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Align the tokens of both tokenizers in every document."""
    return alignment_report(read_table(spark, root, "documents"), tokenizer_dir)
