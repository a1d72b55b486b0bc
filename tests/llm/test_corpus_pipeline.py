"""The stages of the corpus pipeline over small tables that the tests write."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SYLLABLES = "ka lo mi ne tu ra si vo pe du ba gi".split()


def invented(rng, words):
    """Made-up prose."""
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Folder and texts of a made-up corpus: junk, repeated lines, copies and benchmark passages among clean documents."""
    rng, root = random.Random(12), str(tmp_path_factory.mktemp("corpus"))
    clean = {i: "\n".join(invented(rng, 40) for _ in range(4)) for i in range(200)}
    junk = {i: " ".join(w + "$$%#|" for w in invented(rng, 150).split()) for i in range(200, 300)}
    shared = "\n".join(invented(rng, 30) for _ in range(3))
    leak = invented(rng, 30)
    near = "\n".join(f"{line} {'' if k in (0, 3) else 'zz'}" for k, line in enumerate(clean[7].split("\n")))
    made = {400: f"{shared}\n{invented(rng, 80)}", 401: f"{shared}\n{invented(rng, 80)}", 402: near,
            403: f"{invented(rng, 60)} {leak} {invented(rng, 60)}"}
    rows = [(i, text, "en", "web", len(text)) for i, text in {**clean, **junk, **made}.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    # Extra columns named like those that the stages work with.
    for name in ("score", "hit", "hits", "row_key", "lines_removed", "given"):
        docs = docs.withColumn(name, F.lit("kept"))
    docs.write.parquet(f"{root}/documents.parquet")
    labels = [(i, int(i < 200), 0) for i in range(300) if i % 4]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([("item", leak)], "item_id string, text string").write.parquet(f"{root}/benchmark.parquet")
    return root, clean, made, shared


def test_stages_take_effect(spark, corpus):
    root, clean, made, shared = corpus
    docs, seen = spark.read.parquet(f"{root}/documents.parquet"), {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, root)
        assert docs.columns == columns
        seen[name] = {r["doc_id"]: r for r in docs.collect()}
        assert all(r[c] == "kept" for r in seen[name].values() for c in columns[5:])
        assert all(r["n_chars"] == len(r["text"]) for r in seen[name].values())
        docs = spark.createDataFrame(list(seen[name].values()), docs.schema)
    assert seen["quality"].keys() == clean.keys() | made.keys()
    assert shared in seen["line_dedup"][400]["text"] and shared not in seen["line_dedup"][401]["text"]
    assert seen["near_dedup"].keys() <= clean.keys() | {400, 401, 403}
    assert seen["decontamination"].keys() == clean.keys() | {400, 401}


def test_run(spark, corpus):
    root, clean, _, _ = corpus
    found = {r["doc_id"]: r for r in corpus_pipeline.run(spark, root).collect()}
    assert found.keys() == clean.keys() | {400, 401}
    assert all(r["exact"] and r["n_tokens"] == len(r["token_ids"]) > 0 for r in found.values())
