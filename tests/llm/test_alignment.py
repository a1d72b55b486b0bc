"""Token alignment against one found by comparing every token with every other."""

import hashlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tidemark.llm import alignment
from tidemark.llm.store import vocabulary_file

#: Made up for the test: strings of special tokens, runs of spaces, characters of several bytes, and a text that pieces can't spell.
TEXTS = ["The cat sat.", "the cat  sat", "", None, "a<|endoftext|>b </s> <s>", "ünïcödé 漢字 🙂", "▁x", " lead and trail ", "\n\n\t",
         "The cat sat.", "supercalifragilistic " * 40]


def plain_tokens(text):
    """Byte spans and ids of both tokenizations, by the libraries themselves."""
    if not text:
        return [], []
    byte_level = Tokenizer.from_file(vocabulary_file("byte_bpe_50k.json"))
    byte_level.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=vocabulary_file("piece_bpe_32k.model"))
    tokenizers = alignment.worker_tokenizers(*alignment._paths(None))
    out = []
    for ids, t in zip((byte_level.encode(" " + text, add_special_tokens=False).ids, pieces.encode(text)), tokenizers, strict=True):
        ends = np.cumsum([t.lengths[i] for i in ids])
        spelled = b"".join(t.bytes[t.starts[i]:t.starts[i] + t.lengths[i]].tobytes() for i in ids)
        if spelled != (" " + text).encode():
            return [], []
        out.append([(int(e - t.lengths[i]), int(e), i) for e, i in zip(ends, ids, strict=True)])
    return out


def plain_report(texts):
    tokens = [plain_tokens(text) for text in texts]
    links = [[(i, j) for s, e, i in a for s2, e2, j in b if s < e2 and s2 < e] for a, b in tokens]
    held = Counter(pair for own in links for pair in set(own))
    best = {}
    for (i, _), n in held.items():
        best[i] = max(best.get(i, 0), n)
    out = []
    for k, ((a, b), own) in enumerate(zip(tokens, links, strict=True)):
        groups, start = [], 0
        for end in sorted({e for _, e, _ in a} & {e for _, e, _ in b}):
            groups.append("|".join(",".join(str(i) for s, e, i in side if start < e <= end) for side in (a, b)))
            start = end
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        out.append((k, len(a), len(b), len(groups), len(own), digest, sum(held[p] == best[p[0]] for p in own), sum(held[p] for p in own)))
    return out


@pytest.mark.parametrize("sent_pairs", [4_000_000, 0])
def test_report(spark, sent_pairs):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").selectExpr("*", "1 as pairs", "2 as row")
    found = alignment.alignment_report(docs.repartition(3), sent_pairs=sent_pairs)
    assert sorted(tuple(r) for r in found.collect()) == plain_report(TEXTS)


def test_no_documents(spark):
    assert alignment.alignment_report(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_groups_cover_all_tokens(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    for row in alignment.align(docs).collect():
        a, b = plain_tokens(row["text"])
        own = row["alignment"]
        assert (own["a_ids"], own["b_ids"]) == ([i for *_, i in a], [i for *_, i in b])
        assert [a[k - 1][1] for k in own["a_ends"]] == [b[k - 1][1] for k in own["b_ends"]]
        assert not a or (own["a_ends"][-1], own["b_ends"][-1]) == (len(a), len(b))


ENDS = st.lists(st.integers(1, 200), unique=True).map(sorted)


@settings(deadline=None)
@given(ENDS, ENDS, st.integers(1, 9))
def test_pieces_of_any_size_merge_alike(a, b, size):
    a, b = np.array([*a, 201]), np.array([*b, 201])
    overlaps, cuts = alignment.merge_ends(a, b, size)
    starts = [np.r_[0, x[:-1]] for x in (a, b)]
    assert sorted(zip(*overlaps.tolist())) == [(i, j) for i in range(len(a)) for j in range(len(b))
                                               if starts[0][i] < b[j] and starts[1][j] < a[i]]
    assert a[cuts[0] - 1].tolist() == b[cuts[1] - 1].tolist() == sorted(set(a.tolist()) & set(b.tolist()))


def test_long_runs(spark):
    tokenizer = alignment.worker_tokenizers(*alignment._paths(None))[0]
    assert len(tokenizer.encode([" " * 1_500_000])[0]) > 1_000_000
