"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages of which only the bag has a label.  Every
passage is encoded; a gated attention layer learns from the documents' labels
how much each passage counts, and the document is scored by the weighted sum.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.arrays import WORD_BYTES, mix, span_hashes, spans, text_bytes, text_slices
from tidemark.tables import read_table

PASSAGE_BYTES = 600
#: Bytes of text handled at a time; the memory of a task grows with it.
SLICE_BYTES = 256 << 10
#: Labelled documents to learn from, at most.
SAMPLE = 5_000
#: Kinds of bytes whose shares describe a passage; the last is everything beyond ASCII, bytes named nowhere are the first.
KINDS = ["", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t\r", "\n", ".", ",;:", "!?", "|",
         "#$%&*@^~+=<>", "'\"()[]{}", "-_/\\"]
_KIND = np.zeros(256, np.int64)
for _i, _letters in enumerate(KINDS):
    _KIND[[ord(c) for c in _letters]] = _i
_KIND[128:] = len(KINDS)
FEATURES = len(KINDS) + 1 + 4


def passages(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage, and the number of passages of each text; an empty text is one passage of zeros."""
    data, edges = text_bytes(column)
    counts = np.maximum(1, -(-np.diff(edges) // PASSAGE_BYTES))
    heads = np.cumsum(counts) - counts
    at = np.repeat(heads, np.diff(edges)) + (np.arange(len(data)) - np.repeat(edges[:-1], np.diff(edges))) // PASSAGE_BYTES
    n, kinds = int(counts.sum()), len(KINDS) + 1
    shares = np.bincount(at * kinds + _KIND[data], minlength=n * kinds).reshape(n, kinds)
    sizes = shares.sum(1)
    starts, ends, _ = spans(WORD_BYTES[data], edges)
    words, place = span_hashes(data, starts, ends), at[starts]
    per = np.bincount(place, minlength=n)
    _, once = np.unique(words ^ mix(place.astype(np.uint64)), return_index=True)
    distinct = np.bincount(place[once], minlength=n)
    again = np.bincount(place[1:][(words[1:] == words[:-1]) & (place[1:] == place[:-1])], minlength=n)
    letters = np.bincount(place, ends - starts, minlength=n)
    more = np.stack([distinct / np.maximum(per, 1), again / np.maximum(per, 1), letters / np.maximum(per, 1) / 10,
                     np.log1p(sizes) / 10], 1)
    return np.hstack([shares / np.maximum(sizes, 1)[:, None], more]).astype(np.float32), counts


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class AttentionModel:
    """Encoder, gated attention and score of a bag of passages."""

    def __init__(self, mean: np.ndarray, scale: np.ndarray, hidden: int = 16, gate: int = 8, seed: int = 7):
        draw = np.random.default_rng(seed).normal
        self.mean, self.scale = mean, scale
        self.p = {"encode": draw(0, 0.3, (len(mean), hidden)), "shift": np.zeros(hidden),
                  "look": draw(0, 0.3, (hidden, gate)), "gate": draw(0, 0.3, (hidden, gate)), "weigh": draw(0, 0.3, gate),
                  "score": draw(0, 0.3, hidden), "bias": np.zeros(1)}

    def forward(self, x: np.ndarray, counts: np.ndarray) -> dict[str, np.ndarray]:
        p, heads = self.p, np.cumsum(counts) - counts
        h = np.tanh((x - self.mean) / self.scale @ p["encode"] + p["shift"])
        look, gate = np.tanh(h @ p["look"]), _sigmoid(h @ p["gate"])
        e = (look * gate) @ p["weigh"]
        e = np.exp(e - np.repeat(np.maximum.reduceat(e, heads), counts))
        a = e / np.repeat(np.add.reduceat(e, heads), counts)
        z = np.add.reduceat(a[:, None] * h, heads, axis=0)
        return {"h": h, "look": look, "gate": gate, "a": a, "z": z, "y": _sigmoid(z @ p["score"] + p["bias"]), "heads": heads}

    def gradients(self, x: np.ndarray, counts: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean log loss."""
        p, f = self.p, self.forward(x, counts)
        off = (f["y"] - labels) / len(labels)
        dz = np.repeat(off[:, None] * p["score"], counts, axis=0)
        da = (f["h"] * dz).sum(1)
        de = f["a"] * (da - np.repeat(np.add.reduceat(f["a"] * da, f["heads"]), counts))
        both = de[:, None] * p["weigh"]
        dlook = both * f["gate"] * (1 - f["look"] ** 2)
        dgate = both * f["look"] * f["gate"] * (1 - f["gate"])
        dh = (f["a"][:, None] * dz + dlook @ p["look"].T + dgate @ p["gate"].T) * (1 - f["h"] ** 2)
        return {"encode": ((x - self.mean) / self.scale).T @ dh, "shift": dh.sum(0), "look": f["h"].T @ dlook,
                "gate": f["h"].T @ dgate, "weigh": (f["look"] * f["gate"]).T @ de, "score": f["z"].T @ off, "bias": off.sum(keepdims=True)}

    def fit(self, x: np.ndarray, counts: np.ndarray, labels: np.ndarray, steps: int = 600, batch: int = 512, rate: float = 0.01) -> None:
        """Adam over shuffled batches of documents."""
        heads, rng = np.cumsum(counts) - counts, np.random.default_rng(11)
        m, v = ({k: np.zeros_like(w) for k, w in self.p.items()} for _ in range(2))
        for t in range(1, steps + 1):
            bags = rng.integers(0, len(counts), min(batch, len(counts)))
            rows = np.concatenate([np.arange(heads[b], heads[b] + counts[b]) for b in bags])
            for k, g in self.gradients(x[rows], counts[bags], labels[bags]).items():
                m[k] += 0.1 * (g - m[k])
                v[k] += 0.001 * (g * g - v[k])
                step = rate * min(1, 2 * (1 - t / (steps + 1)))
                self.p[k] = self.p[k] - step * (m[k] / (1 - 0.9**t)) / (np.sqrt(v[k] / (1 - 0.999**t)) + 1e-8)


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> AttentionModel | None:
    """Learn from up to ``sample`` labelled documents, picked by a hash of their id.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad; rows with nulls
    are ignored, and of contradicting rows the lower label counts).  Empty
    texts are taken as bad.  None if there is no labelled document.
    """
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "quality")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, limit=SLICE_BYTES):
                x, counts = passages(part.column("text"))
                cut = np.split(x, np.cumsum(counts)[:-1])
                yield pa.RecordBatch.from_arrays([pa.array([c.tobytes() for c in cut]), part.column("quality").cast(pa.int32())],
                                                 ["passages", "quality"])

    rows = texts.mapInArrow(encode, "passages binary, quality int").toPandas()
    if rows.empty:
        return None
    rows = rows.sort_values(["passages", "quality"], ignore_index=True)  # the same model whatever order tasks end in
    bags = [np.frombuffer(b, np.float32).reshape(-1, FEATURES) for b in rows["passages"]]
    bags += [np.zeros((1, FEATURES), np.float32)] * (1 + len(bags) // 100)
    truth = np.r_[rows["quality"].to_numpy(float), np.zeros(len(bags) - len(rows))]
    x = np.concatenate(bags)
    model = AttentionModel(x.mean(0), x.std(0) + 1e-3)
    model.fit(x, np.array([len(b) for b in bags]), truth)
    return model


def score_quality(docs: DataFrame, model: AttentionModel | None, text: str = "text", name: str = "score") -> DataFrame:
    """Add the probability that a text is good; without a model it is 0.5 for all.

    Whole texts are scored, null as empty.  A column already named so is replaced.
    """
    kept = [c for c in docs.columns if c != name]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, text, SLICE_BYTES):
                y = model.forward(*passages(part.column(text)))["y"] if model else np.full(part.num_rows, 0.5)
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), pa.array(y, pa.float64())], [*kept, name])

    return docs.mapInArrow(run, T.StructType([*(docs.schema[c] for c in kept), T.StructField(name, T.DoubleType())]))


def fold(key: Column, folds: int) -> Column:
    """A fixed part of the rows by their key, from 0 to ``folds`` - 1."""
    return F.crc32(key.cast("string")) % folds


def quality_scores(spark: SparkSession, root: str, threshold: float = 0.3) -> DataFrame:
    """Score all documents with a model that never saw the labels of one fifth of them (``held_out``)."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    model = fit_quality(docs, read_table(spark, root, "labels").where(fold(F.col("doc_id"), 5) != 0))
    return score_quality(docs, model).select(
        "doc_id", F.coalesce(fold(F.col("doc_id"), 5) == 0, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"))
