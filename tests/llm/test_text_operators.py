"""Operators on texts against plain Python versions, on small invented rows with odd ones among them."""

import collections
import hashlib
import math
import os
import re
import time
import tracemalloc
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from kpiflow.llm import language_model
from kpiflow.llm.components import cut_lineage, stored
from kpiflow.llm.domain_mixing import fit_rates, mix_domains, repeat_documents
from kpiflow.llm.jaccard_join import similar_documents
from kpiflow.llm.language_model import score_texts
from kpiflow.llm.line_dedup import remove_repeated_lines
from kpiflow.llm.piece_encoding import (Pieces, Segmented, decode_batch, decode_texts, default_model, encode_batch,
                                        encode_texts)
from kpiflow.llm.quality_model import score_quality, train_quality_network

WORD = re.compile("[^\x20\x09-\x0d]+")
BASE = [f"w{i * i % 97}" for i in range(60)]


def _changed(*places):
    return " ".join("new" if i in places else w for i, w in enumerate(BASE))


# Invented texts: exact and near copies, shared passages, short, empty and missing ones.
TEXTS = [" ".join(BASE), _changed(30), _changed(10, 50), " ".join(BASE), None, "", " \t\n", "One", "one",
         "a b c", "A  b\nc", "x y z " + " ".join(BASE[5:25]), " ".join(BASE[5:17]), "é ü ß \U0001F600 " * 9,
         "of " * 500, "q" * 3000, "first line\nsecond line\nthird\nfourth\nfifth\n" * 3]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i * 7 + 3, t, "other", None) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, id string, n long").repartition(3)


def _words(text, lower=True):
    text = text or ""
    return WORD.findall(text.translate({i: i + 32 for i in range(65, 91)}) if lower else text)


def test_similar_documents_equal_all_pairs(documents):
    sets = {}
    for r in documents.collect():
        w = _words(r["text"])
        sets[r["doc_id"]] = {tuple(w[i: i + 4]) for i in range(len(w) - 3)} if len(w) > 3 else {tuple(w)} - {()}
    label = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 70 * len(sets[a] | sets[b]):
                    label[a] = min(label[a], label[b])
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similar_documents(documents, 70, 4).collect()}
    assert got == {i: (len(s), label[i]) for i, s in sets.items()}
    assert len(set(label.values())) < len(label)
    assert similar_documents(documents.limit(0), 70, 4).count() == 0


@pytest.mark.parametrize("percent, size", [(85, 4), (30, 3)])
def test_groups_of_changed_copies_equal_all_pairs(spark, percent, size):
    rng = np.random.default_rng(2)
    rows = []
    for length in rng.choice([5, 7, 12, 30, 80], 40):
        base = [f"w{i}" for i in rng.integers(0, 400, length)]
        for _ in range(rng.integers(1, 7)):
            words = list(base)
            for place in rng.integers(0, length, rng.integers(0, 4)):
                words[place] = f"x{rng.integers(50)}"
            rows.append((len(rows), " ".join(words)))
    sets = [{tuple(w[i: i + size]) for i in range(len(w) - size + 1)} for w in (t.split() for _, t in rows)]
    linked = np.array([[100 * len(a & b) >= percent * len(a | b) for b in sets] for a in sets])
    least = np.arange(len(rows))
    for _ in rows:
        least = np.where(linked, least, len(rows)).min(axis=1)
    got = similar_documents(spark.createDataFrame(rows, "doc_id long, text string"), percent, size)
    assert {r["doc_id"]: r["component_id"] for r in got.collect()} == dict(enumerate(least.tolist()))


def test_base_scores_follow_smoothed_counts(documents):
    held_out = F.col("doc_id") % 2 == 0
    tokens = {r["doc_id"]: [*_words(r["text"]), 0] for r in documents.collect()}
    counts = collections.Counter(w for i, ws in tokens.items() if i % 2 for w in ws)
    total = sum(counts.values())
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    rows = score_texts(documents, held_out, vocabulary, rounds=1).collect()
    assert len(rows) == len(tokens)
    for r in rows:
        own = tokens[r["doc_id"]]
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(w in counts for w in own), total)
        assert math.isclose(r["base_score"], base, rel_tol=1e-9) and r["score"] < 0


def test_rare_words_score_alike_whether_workers_hold_them_or_not(spark, monkeypatch):
    # Texts are so short that each subword has all those before it in its window.
    rows = [(i, " ".join(BASE[(i * k) % 60] for k in range(1, 5))) for i in range(40)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")

    def scores():
        scored = score_texts(documents, F.col("doc_id") % 2 == 0, vocabulary, rounds=0)
        return [x for r in scored.orderBy("doc_id").collect() for x in (r["n_known"], r["base_score"], r["score"])]

    held = scores()
    monkeypatch.setattr(language_model, "LEAST_SHARE", 0.05)
    assert scores() == pytest.approx(held, rel=1e-5)


def test_only_numbers_of_rare_words_travel_with_texts(spark, monkeypatch):
    # Made-up texts; one row comes twice, and one id has two texts.
    rows = [(i, " ".join(BASE[(i * k) % 60] for k in range(1, 9))) for i in range(1, 20)]
    documents = spark.createDataFrame([*rows, rows[3], (4, "other words"), (None, rows[5][1])], "doc_id long, text string")
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    kept, own_stored = [], language_model.stored

    def stored(frame):
        kept.append(own_stored(frame))
        return kept[-1]

    def scores():
        scored = score_texts(documents, F.lit(False), vocabulary, rounds=0).collect()
        return sorted((r["doc_id"] or -1, r["n_tokens"], r["n_known"], round(r["base_score"], 6)) for r in scored)

    held = scores()
    monkeypatch.setattr(language_model, "LEAST_SHARE", 0.05)
    monkeypatch.setattr(language_model, "stored", stored)
    assert scores() == held
    assert dict(kept[-1].dtypes)["rare"] == "array<int>" and kept[-1].where("size(rare) > 0").count() == len(held)


def test_rare_subwords_are_told_apart_in_the_context(spark):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(vocabulary, "rb") as file:
        encoding = language_model.Subwords(file.read()).encoding
    pieces = (encoding.decode([i]) for i in range(encoding.n_vocab - 1, 20_000, -1))
    rare = [p[1:] for p in pieces if re.fullmatch(" [a-z]{5,}", p)][:12]
    rows = [(1, "of the and"), (2, " ".join(rare)), (3, " ".join(rare[:3] * 4))]
    documents = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    scores = {r["doc_id"]: r["score"] for r in score_texts(documents, F.col("doc_id") > 1, vocabulary, rounds=0).collect()}
    assert scores[3] > scores[2] + 3


def test_model_trains_on_all_of_a_long_text(spark, monkeypatch):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    trained = []

    def train(training, tables, ranks, model):
        trained.append((tables.value, ranks.value, own_train(training, tables, ranks, model)))
        return trained[-1][2]

    own_train = language_model._train
    monkeypatch.setattr(language_model, "_train", train)
    words = [f"{a}{b}" for a in "bdfgklmn" for b in ("all", "ear", "ine", "old", "ust", "ight", "ore", "and")] * 20
    documents = spark.createDataFrame([(1, " ".join(sorted(words)))], "doc_id long, text string")
    score_texts(documents, F.lit(False), vocabulary, rounds=1).collect()
    (tables, ranks, model), = trained
    ids, _ = language_model.Subwords(ranks).encode(sorted(set(words)))
    moved = (model.weights["gate"] != language_model.AttentionModel().weights["gate"]).any(axis=1)
    assert moved[tables.rank[ids]].all()


def test_memory_for_scoring_does_not_grow_with_the_batch():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = file.read()
    size, common, none = language_model.Subwords(ranks).size + 1, language_model.COMMON, (np.empty(0, "u8"), np.empty(0, "i8"))
    even = np.full(common, 1 / common, "f4")
    tables = language_model.Tables(np.minimum(np.arange(size), common - 1), even, np.ones(size, "f4"),
                                   np.tile(even, (common, 1)), np.full(common, 0.5, "f4"), none, none)
    texts = [" ".join(f"{i * k % 9973}" for k in range(1, 5_000)) for i in range(1, 160)]  # made-up words
    batch = pa.RecordBatch.from_pydict({"id": range(len(texts)), "held_out": [False] * len(texts), "text": texts,
                                        "rare": pa.nulls(len(texts), pa.list_(pa.int32()))})
    score = language_model._score(SimpleNamespace(value=tables), SimpleNamespace(value=ranks),
                                  language_model.AttentionModel(), 10)
    tracemalloc.start()
    scored = sum(map(len, score(iter([batch]))))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert scored == len(texts) and peak < 160e6, peak


def test_pieces_round_trip_and_come_best_first(documents):
    encoded = encode_texts(documents, default_model(), n=3)
    back = {r["doc_id"]: r["text"] for r in decode_texts(encoded, default_model()).collect()}
    assert back == {r["doc_id"]: r["text"] or "" for r in documents.collect()}
    for r in encoded.collect():
        scores = [r["score"], *(a["score"] for a in r["alternatives"])]
        assert scores == sorted(scores, reverse=True)


@pytest.fixture(scope="module")
def pieces():
    with open(default_model(), "rb") as file:
        return Pieces(file.read())


def _segmentations(pieces, text):
    """(score, ids) of every way to cut a text into pieces; characters without one are spelt in bytes."""
    if not text:
        return [(0.0, [])]
    out = []
    for k in range(1, len(text) + 1):
        part = text[:k].encode()
        piece = pieces.by_text.get(part)
        if piece is not None or k == 1:
            score = pieces.unknown if piece is None else pieces.scores[piece]
            ids = pieces.byte_ids[list(part)].tolist() if piece is None else [piece]
            out += [(score + rest, ids + more) for rest, more in _segmentations(pieces, text[k:])]
    return out


def test_n_best_equals_all_segmentations(pieces):
    for unit in (" thonst", "  a\nB", " \U0001F600x", " "):
        want = sorted((s for s, _ in _segmentations(pieces, unit)), reverse=True)[:5]
        assert [s for s, _ in pieces.n_best(unit.encode(), 5)] == pytest.approx(want)


def test_whole_texts_equal_all_segmentations(pieces):
    texts = ["the cat  sat", "on a mat", "\u4e2d\u56fd\u4eba\u6c11\u5927\u5b66\u7684\u4e00\u4e2a\u5b66\u751f", "x\ny \U0001F600 z", ""]
    ids, scores, others = (x.to_pylist() for x in encode_batch(Segmented(pieces), pa.array(texts), 3))
    for text, own, score, more in zip(texts, ids, scores, others):
        every = _segmentations(pieces, " " + text)
        assert [score, *(m["score"] for m in more)] == pytest.approx(sorted((s for s, _ in every), reverse=True)[:3])
        assert score == pytest.approx(max(s for s, i in every if i == own))


def test_common_words_are_one_piece(pieces):
    ids = encode_batch(Segmented(pieces), pa.array(["The committee was there"]), 1)[0].to_pylist()[0]
    assert [pieces.texts[i] for i in ids] == [b" The", b" committee", b" was", b" there"]


def test_long_texts_without_spaces_fall_into_short_units(pieces):
    # Invented text: 60,000 characters in no order, and one that repeats a single letter.
    rng = np.random.default_rng(1)
    texts = ["".join(map(chr, rng.integers(0x4E00, 0x5E00, 60_000))), "q" * 3_000]
    known = Segmented(pieces)
    ids = encode_batch(known, pa.array(texts), 2)[0]
    assert decode_batch(pieces, ids) == texts and len(known.hashes) > 1_000


def test_repeated_lines_go_but_for_the_first(spark):
    passage = "\n".join(f"passage line {i}" for i in range(40))
    rows = [(1, "start\n" + passage), (2, "other\nlines\n" + passage + "\nend"), (3, None), (4, ""), (5, "one line")]
    documents = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, lines string")
    got = {r["doc_id"]: r for r in remove_repeated_lines(documents).collect()}
    assert got[1]["text"] == rows[0][1] and got[1]["removed_lines"] == 0
    assert got[2]["removed_lines"] > 25 and got[2]["text"].startswith("other\n") and got[2]["text"].endswith("end")
    assert [got[i]["text"] for i in (3, 4, 5)] == [None, "", "one line"]


def test_short_repeated_passages_go_whole(spark):
    # Invented lines: passages of 2 to 10 lines amid others, each in two texts.
    rows, want = [(0, "same\n" * 5 + "end"), (1, "\n\n\n"), (2, "\n\n\n"), (None, "a\nb"), (3, "a\nb")], {}
    for n in range(2, 11):
        for k in range(20):
            passage = "\n".join(f"passage {n} {k} {i}" for i in range(n))
            i = 10_000 + n * 100 + k
            rows += [(i, f"one {i}\ntwo {i}\n{passage}\nthree {i}"), (i + 5_000, f"four {i}\n{passage}\nfive {i}\n")]
            want |= {i: (rows[-2][1], 0), i + 5_000: (f"four {i}\nfive {i}\n", n)}
    got = {r["doc_id"]: (r["text"], r["removed_lines"])
           for r in remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {i: got[i] for i in want} == want
    assert got[0] == ("same\nsame\nend", 3) and got[2] == ("\n\n\n", 0) and got[None] == ("a\nb", 0) == got[3]


def test_mix_reaches_its_targets(spark):
    # Invented two-language texts; a third of the rows has no label.
    rows = [(i, " ".join((["the", "of", "and"] if i % 4 else ["der", "und", "das"])[(i + k) % 3] for k in range(20 + i % 9)))
            for i in range(400)] + [(900, None), (901, "")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    labelled = spark.createDataFrame([(i, "en" if i % 4 else "de") for i in range(400) if i % 3], "doc_id long, domain string")
    mixed = mix_domains(documents, labelled, {"en": 0.6, "de": 0.4}, least_rate=1.0)
    tokens = mixed.select(*(F.sum(F.col("rate") * F.col("tokens") * F.col("domains")[d]) for d in ("en", "de"))).first()
    assert tokens[0] / (tokens[0] + tokens[1]) == pytest.approx(0.6, abs=0.01)
    assert mixed.count() == 402 and mixed.where("copies < 1").count() == 0
    assert repeat_documents(documents, mixed).select("doc_id").distinct().count() == 402


def test_rates_reach_targets_of_overlapping_domains(spark):
    rng = np.random.default_rng(3)
    tokens, parts = rng.integers(1, 2_000, 3_000), rng.dirichlet([0.5] * 4, 3_000)
    rows = [(int(t), *map(float, p)) for t, p in zip(tokens, parts)]
    posteriors = spark.createDataFrame(rows, "tokens long, p0 double, p1 double, p2 double, p3 double")
    for weights in ([0.4, 0.3, 0.2, 0.1], [0.1, 0.1, 0.2, 0.6]):
        rated = fit_rates(posteriors, weights, 0.0).toPandas()
        assert (rated["rate"] >= 0).all()
        totals = (rated[["p0", "p1", "p2", "p3"]].mul(rated["rate"] * rated["tokens"], axis=0)).sum()
        assert (totals / totals.sum()).tolist() == pytest.approx(weights, abs=0.001)


def test_quality_of_held_out_texts(spark):
    # Invented texts: poor ones are full of symbols.
    def text(i):
        return " ".join(BASE[(i * k) % 60] + ("" if i % 3 else "&&&%") for k in range(1, 40))
    documents = spark.createDataFrame([(i, text(i)) for i in range(300)] + [(999, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(200)] + [(201, None)], "doc_id long, quality int")
    network = train_quality_network(documents, labels, steps=60)
    scores = {r["doc_id"]: r["quality_score"] for r in score_quality(documents, network).collect()}
    assert all((scores[i] > 0.5) == (i % 3 > 0) for i in range(200, 300)) and 0 <= scores[999] <= 1


@pytest.mark.parametrize("keep", [cut_lineage, stored])
def test_kept_tables_leave_no_shuffle_files(spark, keep):
    folders = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()

    def files():
        return {path for folder in folders for path in Path(folder).glob("*/shuffle_*")}

    before = files()
    kept = keep(spark.range(1_000).repartition(3, "id"))
    until = time.monotonic() + 10  # Spark deletes them in the background
    while files() - before and time.monotonic() < until:
        time.sleep(0.1)
    assert not files() - before
    assert kept.count() == 1_000
