"""The toxicity model on invented texts: held-out accuracy, whole long texts, and odd rows."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from kpiflow.llm import toxicity_model
from kpiflow.llm.toxicity_model import WordNetwork, best_threshold, find_toxic_texts, train_toxicity_model, word_buckets

#: Made-up words that stand for insults in these tests; two of them only count side by side.
INSULTS = {"en": ["zorgnik", "blavvet", "grumph"], "fr": ["vilcroc", "moutgras"]}
COLUMNS = "doc_id long, text string, lang string, toxicity string, words int"


def _invented(count, seed):
    rng = np.random.default_rng(seed)
    plain = [f"w{i}" for i in range(300)]
    rows = []
    for i in range(count):
        lang = ["en", "fr"][i % 2]
        words = list(rng.choice(plain, rng.integers(3, 80)))
        toxic = int(rng.random() < 0.3)
        if toxic:
            words.insert(int(rng.integers(len(words) + 1)), str(rng.choice(INSULTS[lang])).title() + "!")
        rows.append((seed * 10_000 + i, " ".join(words), lang, "old", i, toxic))
    return rows


@pytest.fixture(scope="module")
def model(spark):
    rows = _invented(800, 1)
    labels = spark.createDataFrame([(r[0], r[5]) for r in rows] + [(5, None), (6, 1)], "doc_id long, toxic int")
    return train_toxicity_model(spark.createDataFrame([r[:5] for r in rows], COLUMNS), labels)


def test_unseen_texts_are_told_apart(spark, model):
    rows = _invented(400, 2)
    got = {r["doc_id"]: r for r in find_toxic_texts(spark.createDataFrame([r[:5] for r in rows], COLUMNS), model).collect()}
    right = [got[r[0]]["is_toxic"] == bool(r[5]) for r in rows]
    assert np.mean(right) > 0.97
    assert set(model.by_language) == {"en", "fr"}
    assert np.mean([(got[r[0]]["toxicity"] >= 0.3) == bool(r[5]) for r in rows]) > 0.97


def test_every_labelled_text_is_learnt_from(spark, monkeypatch):
    monkeypatch.setattr(toxicity_model, "SHARE_ROWS", 150)
    rows = _invented(600, 3)
    padding = " w7 w8" * 8_000  # over 32,768 bytes
    documents = spark.createDataFrame([(r[0], r[1] + padding * (r[4] % 50 == 0), *r[2:5]) for r in rows], COLUMNS)
    labels = spark.createDataFrame([(r[0], r[5]) for r in rows], "doc_id long, toxic int")
    kept = labels.where(F.pmod(F.xxhash64(F.lit("spare"), "doc_id"), F.lit(4)) != 0).count()
    known = labels.select(F.col("doc_id").alias("id"), F.col("toxic").cast("double").alias("label"))
    shares = toxicity_model._labelled_words(documents, known, "lang", 4)
    assert shares.count() == len(rows) and shares.where("not spare").count() == kept
    model = train_toxicity_model(documents, labels)
    got = {r["doc_id"]: r["toxicity"] for r in find_toxic_texts(documents, model).collect()}
    assert np.mean([(got[r[0]] >= 0.3) == bool(r[5]) for r in rows]) > 0.97


def test_odd_rows_long_texts_and_languages(spark, model):
    long = " ".join(["w7 w8"] * 200_000)
    rows = [(1, None, "en"), (2, "", None), (3, " \n", "xx"), (4, long, "en"), (5, long + " zorgnik", "fr"), (None, "Zorgnik", None),
            (6, "zorgnik", "en"), (6, "zorgnik", "en")]
    frame = spark.createDataFrame([(*r, None, 1) for r in rows], COLUMNS)
    got = find_toxic_texts(frame, model)
    assert got.columns == ["doc_id", "text", "lang", "words", "toxicity", "is_toxic"]
    found = [(r["doc_id"], r["toxicity"], r["is_toxic"]) for r in got.collect()]
    assert len(found) == len(rows) and all(0 <= s <= 1 for _, s, _ in found)
    assert len({s for i, s, _ in found if i in (1, 2, 3)}) == 1
    assert {i for i, _, flagged in found if flagged} == {5, 6, None}
    assert find_toxic_texts(frame.where("false"), model).isEmpty()
    assert find_toxic_texts(frame.drop("lang"), model, language=None).count() == len(rows)


def test_without_labels_all_is_even(spark):
    docs = spark.createDataFrame([(1, "w1", "en", "", 1)], COLUMNS)
    for labels in ([], [(1, None)], [(1, 0)], [(2, 1)]):
        model = train_toxicity_model(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
        assert 0.3 < find_toxic_texts(docs, model).first()["toxicity"] < 0.7


def test_parts_give_the_peaks_of_whole_texts(monkeypatch):
    rng = np.random.default_rng(4)
    texts = [" ".join(f"w{i}" for i in rng.integers(0, 50, n)) for n in (0, 1, 2, 40, 0, 7, 90, 1)]
    buckets, bounds = word_buckets(pa.array(texts))
    network = WordNetwork()
    want = []
    for begin, end in zip(bounds[:-1], bounds[1:]):
        vectors = np.concatenate([network.words[buckets[begin:end]], np.zeros((2, toxicity_model.SIZE), "f4")])
        places = [np.concatenate([sum(vectors[i + k] @ one[k] for k in range(len(one))) for one in network.filters])
                  for i in range(end - begin)]
        want.append(np.max(places, axis=0) if places else np.full(len(network.shift), -np.inf))
    for part in (5, 16, 1 << 16):
        monkeypatch.setattr(toxicity_model, "PART", part)
        np.testing.assert_allclose(network.peaks(*toxicity_model.spaced(buckets, bounds)), np.array(want), atol=1e-5)


def test_threshold_balances_precision_and_recall():
    scores, labels = np.array([0.9, 0.8, 0.8, 0.4, 0.1]), np.array([1, 1, 1, 0, 0])
    assert 0.4 < best_threshold(scores, labels, np.ones(5)) < 0.8
    assert best_threshold(np.array([0.2]), np.array([1]), np.ones(1)) == pytest.approx(0.1)


def test_gradients_match_differences():
    network, rng = WordNetwork(), np.random.default_rng(9)
    buckets, bounds = word_buckets(pa.array(["a b c d", "b d", "e a a"]))
    places, starts = toxicity_model.spaced(buckets, bounds)
    labels = np.array([1.0, 0.0, 1.0])

    def loss():
        odds = network.log_odds(network.peaks(places, starts)).astype("f8")
        return np.mean(np.log1p(np.exp(-odds)) * labels + np.log1p(np.exp(odds)) * (1 - labels))

    (which, words), *filters, shift, out, bias = network.gradients(places, starts, labels)
    for weight, gradient in [(network.out, out), (network.bias, bias), (network.filters[1], filters[1])]:
        at = tuple(int(rng.integers(n)) for n in weight.shape)
        before, step = weight[at], 1e-2
        weight[at] = before + step
        more = loss()
        weight[at] = before - step
        less = loss()
        weight[at] = before
        assert (more - less) / (2 * step) == pytest.approx(float(gradient[at]), abs=2e-3)


def test_changes_travel_at_half_their_size():
    numbers = np.random.default_rng(1).standard_normal(1_000).astype("f4") * np.float32(1e-6)
    halves = toxicity_model.shortened(numbers)
    assert halves.nbytes * 2 == numbers.nbytes
    np.testing.assert_allclose(toxicity_model.lengthened(halves), numbers, rtol=2 ** -8)
    assert not toxicity_model.lengthened(toxicity_model.shortened(np.zeros(3, "f4"))).any()
