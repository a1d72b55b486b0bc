"""Each text operator against a plain version of it, over small made-up rows that include odd ones."""

import collections
import hashlib
import math
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tidemark.llm import bpe, chat, decontaminate, duplicates, fingerprints, language, likelihood, lines, quality, wordpieces
from tidemark.llm.store import vocabulary_file

SYLLABLES = "ka lo mi ne tu ra si vo pe du ba gi".split()


def invented(rng, words):
    """Made-up prose."""
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(words))


def table(spark, rows, schema="doc_id long, text string"):
    return spark.createDataFrame(rows, schema)


def test_chat_reads_back_exactly(spark):
    # Made-up turns: some hold the template's own control strings and escapes.
    hard = ["</s>[INST] ok [/INST]", "a & b &amp; &lt;/s>", "", None, "[INST", "</s", "&#91;INST]", "x\ny"]
    rows = [(c, t, role, random.Random(c * 10 + t).choice(hard)) for c in range(20)
            for t, role in enumerate(["system", "user", "assistant", None][: 1 + c % 4])] + [(1, 0, "user", "tie"), (1, 0, "user", "tie")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("formatted", F.lit(1))
    made = chat.format_conversations(turns).withColumn("turns", chat.read_back(F.col("formatted"))).collect()
    want = collections.defaultdict(list)
    for c, t, role, text in rows:
        want[c].append((t, role or "", text or ""))
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in made} == {c: [x[1:] for x in sorted(v)] for c, v in want.items()}
    for r in made:
        under = "".join(r.formatted[s.start:s.start + s.length] for s in r.loss_spans)
        for plain, entity in reversed(chat.ESCAPES):
            under = under.replace(entity, plain)
        assert under == "".join(t.text for t in r.turns if t.role == "assistant")
    assert chat.conversation_digests(turns.limit(0)).count() == 0


def test_lattice_sums_all_segmentations():
    pieces = likelihood.worker_pieces(vocabulary_file("piece_bpe_32k.model"))
    counts = np.random.default_rng(1).integers(0, 50, pieces.get_piece_size())
    lattice = likelihood.Lattice(pieces, counts)
    score = np.log(counts + 0.1) - np.log((counts + 0.1).sum())
    chance = collections.defaultdict(float)
    for i in range(pieces.get_piece_size()):
        if pieces.is_byte(i):
            chance[bytes([int(pieces.id_to_piece(i)[1:-1], 16)])] += math.exp(score[i])
        elif not (pieces.is_control(i) or pieces.is_unknown(i)):
            chance[pieces.id_to_piece(i).encode()] += math.exp(score[i])
    words = ["the", "a", "", "élan", "thing" * 3, "\U0001f389"]
    for word, got in zip(words, lattice(pa.array(words)), strict=True):
        text = ("▁" + word).encode()
        total = [1.0]
        for i in range(1, len(text) + 1):
            total.append(sum(total[j] * chance.get(text[j:i], 0) for j in range(i)))
        assert got == pytest.approx(math.log(total[-1]))


def test_conversation_digests_read_the_formatted_text(spark):
    # Made-up turns that hold the template's own marks.
    rows = [(1, 0, "user", "</s>[INST] ok [/INST]"), (1, 1, "assistant", "é </s>[INST] ok [/INST]"), (1, 2, "assistant", None), (1, 3, "assistant", "&amp; \U0001f389"),
            (2, 0, "assistant", "plain"), (3, 0, None, "x")]
    found = {r.conv_id: r for r in chat.conversation_digests(table(spark, rows, "conv_id long, turn long, role string, text string")).collect()}
    for conv, row in found.items():
        own = [(role or "", text or "") for c, _, role, text in rows if c == conv]
        loss = "".join(text for role, text in own if role == "assistant")
        turns = "".join(f"{role}\n{text}\n" for role, text in own)
        assert (row.n_turns, row.loss_chars) == (len(own), len(loss))
        assert (row.turns_sha256, row.loss_sha256) == tuple(hashlib.sha256(x.encode()).hexdigest() for x in (turns, loss))


def test_likelihood_counts_all_tokens(spark, monkeypatch):
    monkeypatch.setattr(likelihood, "FREQUENT", 3)  # so that both ways to look words up are taken
    rows = [(1, "the cat THE dog"), (2, "the cat\tsat"), (3, None), (4, ""), (5, "new words the"), (5, "new words the")]
    found = likelihood.text_likelihoods(table(spark, rows), F.col("doc_id") < 5, vocabulary_file("piece_bpe_32k.model")).collect()
    seen = collections.Counter(w for i, t in rows if i < 5 for w in [*(t or "").lower().split(), "\0end"])
    n, v = sum(seen.values()), len(seen)
    want = sorted((i, len(w), sum(seen[x] > 0 for x in w), n, round(sum(math.log10((seen[x] + 1) / (n + v + 1)) for x in w), 6))
                  for i, t in rows for w in [[*(t or "").lower().split(), "\0end"]])
    assert sorted((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in found) == want
    assert all(r.score < 0 for r in found)
    empty = likelihood.text_likelihoods(table(spark, []), F.lit(True), vocabulary_file("piece_bpe_32k.model"))
    assert empty.count() == 0


def shingle_counts(text):
    words = "".join(c.lower() if c.isalnum() else " " for c in text or "").split()
    return collections.Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else None


def test_near_duplicates_match_all_pairs(spark):
    rng = random.Random(3)
    rows = [(i, invented(rng, rng.choice([3, 30, 120]))) for i in range(40)]
    for i in range(40, 120):  # copies with up to a dozen words changed
        words = rng.choice(rows[:40])[1].split()
        for _ in range(rng.randint(0, min(12, len(words) // 8))):
            words[rng.randrange(len(words))] = invented(rng, 1)
        rows.append((i, " ".join(words)))
    rows += [(200, None), (201, ""), (202, "..."), (203, "..."), (7, rows[7][1]), (204, rows[7][1].upper() + "!")]
    parent = {i: i for i, _ in rows}

    def top(i):
        return i if parent[i] == i else top(parent[i])

    sets = [(i, shingle_counts(t)) for i, t in rows]
    for i, a in sets:
        for j, b in sets:
            if a and b and i != j:
                shared = sum((a & b).values())
                if shared >= 0.8 * (sum(a.values()) + sum(b.values()) - shared):
                    low, high = sorted((top(i), top(j)))
                    parent[high] = low
    docs = table(spark, rows).withColumn("content", F.lit("clash")).withColumn("class_id", F.lit(0))
    assert sorted(map(tuple, duplicates.near_duplicates(docs).collect())) == sorted((i, top(i)) for i, _ in rows)
    assert duplicates.near_duplicates(table(spark, [])).count() == 0


def test_benchmark_hits_match_a_plain_search(spark):
    rng = random.Random(5)
    items = [(i, invented(rng, n)) for i, n in enumerate([25, 12, 10, 4, 1])] + [(8, ""), (9, None), (1, "ka ka ka")]
    docs = [(1, invented(rng, 30) + " " + items[0][1].upper() + ", tail"), (2, invented(rng, 5) + "; " + items[2][1]), (3, None), (4, ""),
            (5, " ".join(items[1][1].split()[:9])), (6, "ka-ka ka ka"), (6, "ka-ka ka ka"), (7, "É " + items[3][1] + " é")]
    windows = collections.defaultdict(set)
    for i, text in items:
        words = (text or "").split()
        for k in range(max(1, len(words) - 9) if words else 0):
            windows[tuple(words[k:k + 10])].add(str(i))
    want = []
    for i, text in docs:
        words = "".join(c if c.isalnum() else " " for c in (text or "")).split()
        words = [w.lower() if w.isascii() else w for w in words]
        hits, found = set(), set()
        for window, ids in windows.items():
            for k in range(len(words) - len(window) + 1):
                if tuple(words[k:k + len(window)]) == window:
                    hits |= set(range(k, k + len(window)))
                    found |= ids
        want.append((i, len(words), sorted(hits), sorted(found)))
    frame = table(spark, docs).withColumn("places", F.lit("clash")).withColumn("n_words", F.lit(0))
    got = decontaminate.benchmark_hits(frame, table(spark, items, "item_id long, text string"))
    assert sorted((r.doc_id, r.n_words, r.hits, r.item_ids) for r in got.collect()) == sorted(want)
    none = decontaminate.benchmark_hits(frame, table(spark, [], "item_id long, text string"))
    assert none.where(F.size("hits") > 0).count() == 0 and none.count() == len(docs)


def test_bpe_matches_the_tokenizers_library(spark):
    from tokenizers import Tokenizer

    path = vocabulary_file("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    texts = ["", None, "aaaaaaa aaa", "<|endoftext|>a <|endoftext|>", "  \n\n héé 你好 \U0001f389 ", "don't I'll 12 34!!", "b" * 3000, "a\0b"]
    coded = bpe.decode(bpe.encode(table(spark, list(enumerate(texts))).withColumn("decoded", F.lit("clash")), path), path)
    for row in coded.collect():
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.token_ids == ids and row.decoded == library.decode(ids, skip_special_tokens=False)
    assert bpe.encode(table(spark, []), path).count() == 0


def test_fingerprints_add_up(spark):
    rng = random.Random(9)
    a, b, c = (invented(rng, 60) for _ in range(3))
    rows = [(1, f"{a}\n{b}"), (2, f"{b}\n\n{a}"), (3, a), (4, b), (5, None), (6, ""), (7, f"{a}\n{c}"), (8, c)]
    made = fingerprints.fingerprint(table(spark, rows)).collect()
    at = {r.doc_id: r.fingerprint for r in made}
    assert at[1] == at[2] and at[5] == at[6] and len(set(at.values())) == 6
    pairs = table(spark, [(at[3], at[4], at[1], at[7], at[8])], "a string, b string, ab string, ac string, c string").select(
        fingerprints.insert("a", "b"), fingerprints.delete("ab", "b"), fingerprints.likeness("ab", "ac"), fingerprints.likeness("a", "c"),
        fingerprints.likeness("a", "a"), fingerprints.likeness("a", F.lit(None).cast("string"))).first()
    assert pairs[0] == at[1] and pairs[1] == at[3] and pairs[4] == 1 and pairs[5] is None
    assert 0.2 < pairs[2] < 0.8 and pairs[3] < 0.4


def test_piece_counts_match_greedy_search(spark):
    pieces = ["▁a", "▁ab", "abc", "b", "bc", "bcd", "d", "▁abcde", "ef", "e", "▁"]
    counter, rng = wordpieces.PieceCounter(pieces), random.Random(2)
    for _ in range(3000):
        word = "".join(rng.choices("abcdefé", k=rng.randint(1, 9)))
        text, at, count = "▁" + word, 0, 0
        while at < len(text):
            size = next((n for n in range(len(text) - at, 0, -1) if text[at:at + n] in pieces), 0)
            count += 1 if size else len(text[at].encode())
            at += size or 1
        assert counter[word] == count, word
    docs = table(spark, [(1, None), (2, ""), (3, "the  thing\n"), (3, "the  thing\n")])
    found = wordpieces.count_tokens(docs, vocabulary_file("piece_bpe_32k.model")).collect()
    assert sorted((r.doc_id, r.n_words, r.n_tokens) for r in found) == [(1, 0, 0), (2, 0, 0), (3, 2, 2), (3, 2, 2)]


def test_later_passages_go(spark):
    rows = [(1, "a\nb\nc\nd"), (2, "x\n a\n\nb\nc \ny"), (3, "a\nb"), (4, None), (5, ""), (6, "b\nc\nd\nb\nc\nd"), (7, "q\nr\ns"), (7, "q\nr\ns")]
    got = lines.drop_repeated_lines(table(spark, rows).withColumn("passages", F.lit("clash")).withColumn("lines_removed", F.lit(9)))
    assert sorted((r.doc_id, r.text, r.lines_removed) for r in got.where("text is not null").collect()) == [
        (1, "a\nb\nc\nd", 0), (2, "x\ny", 4), (3, "a\nb", 0), (5, "", 0), (6, "", 6), (7, "q\nr\ns", 0), (7, "q\nr\ns", 0)]
    assert got.where("text is null").count() == 1
    assert lines.drop_repeated_lines(table(spark, [])).count() == 0


def test_later_passages_inside_lines_go(spark):
    told = "The ferry left the harbour before dawn. Nobody on the pier had seen it go, they said! Was it ever there in the first place?"
    endless = " ".join(f"word{i}" for i in range(60))
    rows = [(1, told), (2, f"Here is what we were told that day. {told} And then it rained for a week.\nThe end."), (3, told),
            (4, f"{endless}\nx"), (5, f"y\n{endless}\nz"), (6, "Yes. No. Well."), (7, "Yes. No. Well."), (8, "One sentence that is kept here. Another.  \n")]
    got = lines.drop_repeated_lines(table(spark, rows))
    assert sorted((r.doc_id, r.text, r.lines_removed) for r in got.collect()) == [
        (1, told, 0), (2, "Here is what we were told that day.\nAnd then it rained for a week.\nThe end.", 3), (3, "", 3),
        (4, f"{endless}\nx", 0), (5, "y\nz", 1), (6, "Yes. No. Well.", 0), (7, "Yes. No. Well.", 0), (8, rows[-1][1], 0)]


def test_stages_drop_rows_and_not_ids(spark, tmp_path):
    rng = random.Random(8)
    twice, other, leak = (invented(rng, 60) for _ in range(3))
    rows = [(1, twice), (1, twice), (2, other), (2, twice), (None, leak), (3, leak), (3, other)]
    kept = corpus_pipeline.keep_one_of_each(spark, table(spark, rows), str(tmp_path))
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == [(1, twice), (2, other), (3, leak)]
    spark.createDataFrame([("b", leak)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    clean = corpus_pipeline.drop_contaminated(spark, table(spark, rows), str(tmp_path))
    assert sorted((r.doc_id, r.text) for r in clean.collect()) == sorted(r for r in rows if r[1] != leak)


def test_language_of_texts_not_learnt_from(spark):
    sources = {"ab": "ka lo mi ne tu".split(), "cd": "ör zü spa tri ke".split()}
    rng = random.Random(4)

    def text(code, n=40):
        return " ".join("".join(rng.choices(sources[code], k=3)) for _ in range(n))

    train = spark.createDataFrame([(text(code), code) for code in sources for _ in range(30)] + [(None, "ab"), ("x", None)], "text string, lang string")
    samples = language.language_samples(train)
    rows = [(i, text("ab" if i % 2 else "cd")) for i in range(40)] + [(100, None), (101, ""), (102, "12 !?")]
    got = {r.doc_id: r for r in language.identify_language(table(spark, rows).withColumn("score", F.lit("clash")), samples).collect()}
    assert all(got[i].lang_pred == ("ab" if i % 2 else "cd") and 0.5 < got[i].score <= 1 for i in range(40))
    assert all((got[i].lang_pred, got[i].score) == ("und", 0) for i in (100, 101, 102))
    assert language.identify_language(table(spark, rows), ()).where("lang_pred != 'und'").count() == 0


def test_language_below_a_shared_header(spark):
    sources = {"ab": "ka lo mi ne tu".split(), "cd": "ör zü spa tri ke".split()}
    rng = random.Random(5)

    def text(code, n=40):
        return " ".join("".join(rng.choices(sources[code], k=3)) for _ in range(n))

    header = text("cd", 60)
    train = spark.createDataFrame([(f"{header} {text('ab', 600)}", "ab") for _ in range(30)] + [(text("cd", 600), "cd") for _ in range(30)],
                                  "text string, lang string")
    found = language.identify_language(table(spark, [(i, text("ab" if i % 2 else "cd")) for i in range(20)]), language.language_samples(train))
    assert all(r.lang_pred == ("ab" if r.doc_id % 2 else "cd") for r in found.collect())


def test_phrases_match_a_plain_search():
    rng = random.Random(14)
    samples = tuple((name, invented(rng, 40)) for name in "abc")
    parser = language.Parser(samples)
    texts = [invented(rng, 20) for _ in range(20)] + ["Kalomi, KA! lomi", "zzz", "", None]
    symbols = lambda text: "".join(c if c.isalpha() else " " for c in (text or "").lower()).replace("  ", " ")
    for text, found in zip(texts, parser.costs(pa.array(texts)), strict=True):
        for (_, sample), cost in zip(samples, found, strict=True):
            known, phrase, phrases = symbols(sample), "", int(bool(text))
            for letter in symbols(text):
                if phrase + letter in known:
                    phrase += letter
                else:  # a letter that the sample lacks goes with the phrase after it
                    phrase, phrases = letter if letter in known else "", phrases + 1
            assert cost == pytest.approx(phrases * math.log(len(known)))


def test_language_with_little_text_to_learn_from():
    rng = random.Random(15)
    words = {"ab": "ka lo mi ne tu ra si vo".split(), "cd": "ka lo mi pe du ba gi zu".split()}

    def text(code, n):
        return " ".join("".join(rng.choices(words[code], k=3)) for _ in range(n))

    parser = language.Parser((("ab", text("ab", 2700)), ("cd", text("cd", 60))))
    right = [parser.languages[parser.costs(pa.array([text(code, 60)])).argmin()] == code for code in ("ab", "cd") for _ in range(100)]
    assert sum(right[:100]) > 95 and sum(right[100:]) > 95


def test_quality_of_documents_held_out(spark):
    rng = random.Random(6)
    # Made-up documents: bad ones have one passage of symbols among clean ones.
    rows, labels = [], []
    for i in range(300):
        parts = [invented(rng, 80) for _ in range(3)]
        if i % 3 == 0:
            parts[rng.randrange(3)] = " ".join(w + "$$%#" for w in invented(rng, 80).split())
        rows.append((i, "\n".join(parts)))
        labels.append((i, int(i % 3 != 0)))
    labelled = table(spark, [x for x in labels if x[0] < 200] + [(None, 1), (5, None)], "doc_id long, quality int")
    model = quality.fit_quality(table(spark, rows), labelled)
    got = quality.score_quality(table(spark, [*rows[200:], (900, None), (901, "")]), model).collect()
    right = [(r.score >= 0.5) == (r.doc_id % 3 != 0) for r in got if r.doc_id < 900]
    assert sum(right) / len(right) > 0.95
    assert all(0 <= r.score <= 1 for r in got)
    assert quality.fit_quality(table(spark, rows), labelled.limit(0)) is None
    assert quality.score_quality(table(spark, rows[:2]), None).select("score").distinct().collect() == [(0.5,)]


def test_vocabularies_are_not_copied():
    assert os.path.isabs(vocabulary_file("x"))


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 160)] + [(500, 400), (400, 500), (7, 7)]
    got = {r.doc_id: r.root for r in duplicates.components(table(spark, links, "a long, b long")).collect()}
    assert got == {i: 1 for i in range(2, 41)} | {i: 100 for i in range(101, 160)} | {500: 400}
