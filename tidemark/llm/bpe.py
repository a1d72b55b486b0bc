"""Byte-level BPE encoding and decoding with a given public vocabulary.

Each task splits its texts into words by the vocabulary's own pattern, encodes
every distinct word of a batch once, and looks the rest up.  The words of a
batch are merged together: their symbols lie in one flat array, all neighbour
pairs are ranked by binary search over the sorted pair keys of the merge list,
and each round merges the lowest-ranked pair of every word.
"""

from __future__ import annotations

import functools
import itertools
import json
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.arrays import gather, text_slices
from tidemark.llm.store import vocabulary_file
from tidemark.tables import read_table

#: The split of byte-level vocabularies; letters come first, for speed, as no other part can begin with one.
WORDS = regex.compile(r" ?\p{L}++|'(?:s|t|re|ve|m|ll|d)| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s+(?!\S)|\s+")
NO_PAIR = np.iinfo(np.int64).max


def _byte_letters() -> dict[str, int]:
    """The byte behind each letter of byte-level vocabularies: printable bytes stand for themselves."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Vocabulary:
    """The token bytes, merge pairs and special tokens of a tokenizer file, as sorted arrays."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        ids, letters = spec["model"]["vocab"], _byte_letters()
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", ())}
        texts = {i: bytes(letters[c] for c in token) for token, i in ids.items() if token not in self.special}
        texts |= {i: token.encode() for token, i in self.special.items()}
        self.lengths = np.zeros(max(texts) + 1, np.int64)
        for i, text in texts.items():
            self.lengths[i] = len(text)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(texts[i] for i in sorted(texts)), np.uint8)
        self.of_byte = np.zeros(256, np.int64)
        for letter, b in letters.items():
            self.of_byte[b] = ids[letter]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        keys = np.array([ids[a] << 32 | ids[b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.pairs, self.ranks = keys[order], order
        self.merged = np.array([ids[a + b] for a, b in pairs], np.int64)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where(self.pairs[at] == keys, self.ranks[at], NO_PAIR)


def merge_words(words: list[bytes], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all words, one word after the other, and the number of tokens of each."""
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    symbols = vocabulary.of_byte[np.frombuffer(b"".join(words), np.uint8)]
    word = np.repeat(np.arange(len(words)), sizes)
    done_symbols, done_words = [], []
    ranks = np.full(len(symbols), NO_PAIR)
    inner = np.flatnonzero(word[1:] == word[:-1])
    ranks[inner] = vocabulary.rank(symbols[inner], symbols[inner + 1])
    while len(symbols):
        heads = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
        lowest = np.minimum.reduceat(ranks, heads)
        counts = np.diff(np.r_[heads, len(symbols)])
        lowest = np.repeat(lowest, counts)
        over = lowest == NO_PAIR
        if over.any():  # words without a pair left are ready
            done_symbols.append(symbols[over])
            done_words.append(word[over])
            symbols, word, ranks, lowest = symbols[~over], word[~over], ranks[~over], lowest[~over]
            if not len(symbols):
                break
        found = np.flatnonzero(ranks == lowest)
        # In a run such as "aaaa" pairs overlap; every second one merges, from the left.
        run = np.flatnonzero(np.r_[True, np.diff(found) != 1])
        place = np.arange(len(found)) - np.repeat(run, np.diff(np.r_[run, len(found)]))
        found = found[place % 2 == 0]
        symbols[found] = vocabulary.merged[ranks[found]]
        keep = np.ones(len(symbols), bool)
        keep[found + 1] = False
        changed = np.zeros(len(symbols), bool)
        changed[found] = True
        changed[(found - 1)[found > 0]] = True  # the pair before a merged symbol is new as well
        changed[(found - 2)[found > 1]] |= ~keep[(found - 1)[found > 1]]
        symbols, word, ranks, changed = symbols[keep], word[keep], ranks[keep], np.flatnonzero(changed[keep])
        ranks[changed] = NO_PAIR
        changed = changed[changed + 1 < len(symbols)]
        changed = changed[word[changed] == word[changed + 1]]
        ranks[changed] = vocabulary.rank(symbols[changed], symbols[changed + 1])
    word = np.concatenate([np.zeros(0, np.int64), *done_words])
    order = np.argsort(word, kind="stable")
    return np.concatenate([np.zeros(0, np.int64), *done_symbols])[order], np.bincount(word, minlength=len(words))


class Encoder:
    """Encodes texts and remembers the words seen, up to ``remembered`` of them, before it starts afresh."""

    def __init__(self, vocabulary: Vocabulary, remembered: int = 400_000):
        self.vocabulary, self.remembered = vocabulary, remembered
        self.special = regex.compile("|".join(map(regex.escape, sorted(vocabulary.special, key=len, reverse=True)))
                                     if vocabulary.special else r"(?!)")
        self.forget()

    def forget(self) -> None:
        self.codes: defaultdict[str | int, int] = defaultdict(itertools.count().__next__)
        self.ids, self.counts = np.zeros(0, np.int32), np.zeros(0, np.int64)

    def learn(self) -> None:
        """Merge the words that have a code but no tokens yet; a special token stands for itself as an int."""
        fresh = list(itertools.islice(self.codes, len(self.counts), None))
        ids, counts = merge_words([b"" if isinstance(w, int) else w.encode() for w in fresh], self.vocabulary)
        special = [i for i, w in enumerate(fresh) if isinstance(w, int)]
        if special:
            ids = np.insert(ids, np.cumsum(counts)[special], [fresh[i] for i in special])
            counts[special] = 1
        self.ids, self.counts = np.r_[self.ids, ids.astype(np.int32)], np.r_[self.counts, counts]

    def __call__(self, texts: list[str | None]) -> pa.ListArray:
        """Token ids of each text; special tokens written out in a text get their own ids."""
        if len(self.codes) > self.remembered:
            self.forget()
        code, words, edges = self.codes.__getitem__, WORDS.findall, [0]
        codes: list[int] = []
        for text in texts:
            start = 0
            for hit in self.special.finditer(text or ""):
                codes.extend(map(code, words(text, start, hit.start())))
                codes.append(code(self.vocabulary.special[hit[0]]))
                start = hit.end()
            codes.extend(map(code, words(text or "", start)))
            edges.append(len(codes))
        self.learn()
        each = np.array(codes, np.int64)
        counts = self.counts[each]
        ids = self.ids[gather((np.cumsum(self.counts) - self.counts)[each], counts)]
        return pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(counts)][edges], pa.int32()), pa.array(ids, pa.int32()))


def decode_ids(column: pa.ListArray, vocabulary: Vocabulary) -> pa.Array:
    """The text of each id list; unknown ids have none, and broken characters read as U+FFFD."""
    ids = column.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    sizes = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    known = (ids >= 0) & (ids < len(vocabulary.lengths))
    ids = np.where(known, ids, 0)
    lengths = np.where(known, vocabulary.lengths[ids], 0)
    data = vocabulary.bytes[gather(vocabulary.starts[ids], lengths)].tobytes()
    edges = np.r_[0, np.cumsum(lengths)][np.r_[0, np.cumsum(sizes)]]
    return pa.array([data[a:b].decode("utf-8", "replace") for a, b in zip(edges[:-1], edges[1:], strict=True)], pa.string())


@functools.cache
def worker_vocabulary(path: str) -> Vocabulary:
    """The vocabulary of a file, read once per Python worker."""
    return Vocabulary(path)


#: Bytes of text handled at a time; the memory of a task grows with it.
SLICE_BYTES = 256 << 10


def _with_columns(docs: DataFrame, added: dict[str, T.DataType], source: str, slices: Callable, start: Callable) -> DataFrame:
    """Add columns computed from another one, some rows at a time; existing ones of these names are replaced.

    ``start`` makes the function from the column to the new ones, once per task.
    """
    kept = [c for c in docs.columns if c not in added]
    schema = T.StructType([*(docs.schema[c] for c in kept), *(T.StructField(name, kind) for name, kind in added.items())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        make = start()
        for batch in batches:
            for part in slices(batch, source):
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), *make(part.column(source))], [*kept, *added])

    return docs.mapInArrow(run, schema)


def _row_slices(batch: pa.RecordBatch, _: str, rows: int = 500) -> Iterator[pa.RecordBatch]:
    return (batch.slice(start, rows) for start in range(0, batch.num_rows, rows))


def _small_slices(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    return text_slices(batch, column, SLICE_BYTES)


def encode(docs: DataFrame, vocabulary_path: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Add the token ids of each whole text.

    Null text counts as empty and gives an empty list.  Repeated rows are kept.
    A column already named like the new one is replaced.
    """
    def start() -> Callable:
        encoder = Encoder(worker_vocabulary(vocabulary_path))
        return lambda column: [encoder(column.to_pylist())]

    return _with_columns(docs, {ids: T.ArrayType(T.IntegerType())}, text, _small_slices, start)


def decode(docs: DataFrame, vocabulary_path: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """Add the text that each list of token ids stands for; null lists give empty text."""
    return _with_columns(docs, {text: T.StringType()}, ids, _row_slices,
                         lambda: lambda column: [decode_ids(column, worker_vocabulary(vocabulary_path))])


def round_trip(docs: DataFrame, vocabulary_path: str, text: str = "text", ids: str = "token_ids", decoded: str = "decoded") -> DataFrame:
    """Add what ``encode`` and ``decode`` add, in one pass over the texts."""
    def start() -> Callable:
        vocabulary = worker_vocabulary(vocabulary_path)
        encoder = Encoder(vocabulary)

        def both(column: pa.Array) -> list[pa.Array]:
            found = encoder(column.to_pylist())
            return [found, decode_ids(found, vocabulary)]

        return both

    return _with_columns(docs, {ids: T.ArrayType(T.IntegerType()), decoded: T.StringType()}, text, _small_slices, start)


def token_digests(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every document; per document the token count and SHA-256 digests of ids and decoded text."""
    vocabulary_path = vocabulary_file("byte_bpe_50k.json", tokenizer_dir)
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    coded = round_trip(docs, vocabulary_path)
    return coded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
