"""Token counts by greedy longest match, in one pass over every word and without building the pieces.

The vocabulary is a trie.  Where a word leaves the trie, a precomputed link
leads on to the longest piece that can follow, together with the number of
pieces that are complete by then, so no letter is read twice.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.arrays import text_slices
from tidemark.llm.store import vocabulary_file
from tidemark.tables import read_table

WORD_START = "▁"
#: Words whose counts a worker remembers, before it starts afresh.
REMEMBERED = 400_000


class PieceCounter(dict):
    """Number of greedy longest pieces of a word; counts of words seen are remembered.

    A character that begins no piece counts as one token for each of its
    UTF-8 bytes.
    """

    def __init__(self, pieces: Iterable[str]):
        super().__init__()
        self.next: list[dict[str, int]] = [{}]
        whole, parents = {0}, [(0, "")]
        for piece in pieces:
            state = 0
            for c in piece:
                if c not in self.next[state]:
                    self.next[state][c] = len(self.next)
                    self.next.append({})
                    parents.append((state, c))
                state = self.next[state][c]
            whole.add(state)
        self.link, self.popped = [0] * len(self.next), [0] * len(self.next)
        # A link needs those of shorter strings only, so the trie is walked level by level.
        level = list(self.next[0].values())
        while level:
            for state in level:
                above, c = parents[state]
                if state in whole:
                    self.popped[state] = 1
                elif above == 0:
                    self.popped[state] = len(c.encode())
                else:
                    self.link[state], self.popped[state] = self.step(self.link[above], c, self.popped[above])
            level = [s for state in level for s in self.next[state].values()]

    def step(self, state: int, c: str, count: int) -> tuple[int, int]:
        """The state after one more character, and the pieces complete by then."""
        while c not in self.next[state]:
            if state == 0:
                return 0, count + len(c.encode())
            count += self.popped[state]
            state = self.link[state]
        return self.next[state][c], count

    def __missing__(self, word: str) -> int:
        state = count = 0
        for c in WORD_START + word:
            state, count = self.step(state, c, count)
        while state:
            count += self.popped[state]
            state = self.link[state]
        self[word] = count
        return count


@functools.cache
def worker_counter(model_path: str) -> PieceCounter:
    """The counter of a SentencePiece model's own pieces, built once per Python worker."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    return PieceCounter(model.id_to_piece(i) for i in range(model.get_piece_size())
                        if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i)))


def count_tokens(docs: DataFrame, model_path: str, text: str = "text") -> DataFrame:
    """Add ``n_words`` and ``n_tokens`` of each whole text, without changing anything else.

    Words are separated by white space.  Null and empty texts have none.
    Columns already named so are replaced.
    """
    kept = [c for c in docs.columns if c not in ("n_words", "n_tokens")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = worker_counter(model_path)
        for batch in batches:
            for part in text_slices(batch, text):
                if len(counter) > REMEMBERED:
                    counter.clear()
                words = [(t or "").split() for t in part.column(text).to_pylist()]
                sizes = np.array([len(w) for w in words], np.int64)
                tokens = np.array([sum(map(counter.__getitem__, w)) for w in words], np.int64)
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), pa.array(sizes), pa.array(tokens)],
                                                 [*kept, "n_words", "n_tokens"])

    return docs.mapInArrow(run, T.StructType([*(docs.schema[c] for c in kept), T.StructField("n_words", T.LongType()),
                                              T.StructField("n_tokens", T.LongType())]))


def document_token_counts(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Words and word pieces of every document."""
    model_path = vocabulary_file("piece_bpe_32k.model", tokenizer_dir)
    return count_tokens(read_table(spark, root, "documents").select("doc_id", "text"), model_path).select(
        "doc_id", "n_words", "n_tokens", (F.col("n_tokens") / F.greatest("n_words", F.lit(1))).alias("tokens_per_word"))
