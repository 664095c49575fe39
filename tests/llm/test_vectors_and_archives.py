"""Vector operators and web archives against plain versions, on small invented rows."""

import base64
import gzip
import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from kpiflow.llm import vector_search, warc
from kpiflow.llm.components import connected_components
from kpiflow.llm.vector_dedup import near_duplicate_vectors
from kpiflow.llm.vector_search import top_inner_products


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((20, 12))
    rows = [(i, [float(x) for x in centres[i % 20] + 0.15 * rng.standard_normal(12)], i % 3) for i in range(700)]
    rows += [(1000 + i, rows[5][1], 2) for i in range(300)]  # many copies of one
    rows += [(2000, None, 1), (2001, [0.0] * 12, 1), (2002, [float("nan")] * 12, 1), (2003, rows[5][1], None), (2050, [], 1)]
    return rows, spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")


def _usable(rows):
    own = [r for r in rows if r[1] and np.isfinite(r[1]).all()]
    return [r[0] for r in own], np.array([np.float32(r[1]) for r in own], dtype=float), [r[2] for r in own]


def test_near_duplicates_equal_all_pairs(vectors):
    rows, frame = vectors
    ids, matrix, labels = _usable(rows)
    norms = np.linalg.norm(matrix, axis=1)
    unit = matrix / np.maximum(norms, 1e-30)[:, None]
    same = np.array([[a == b and a is not None for b in labels] for a in labels])
    linked = (unit @ unit.T >= 0.93) & same & ~np.eye(len(ids), dtype=bool)
    least = np.array(ids)
    for _ in ids:
        least = np.minimum(least, np.where(linked, least, 1 << 60).min(axis=1))
    want = {r[0]: (0, r[0], True) for r in rows}
    want |= {i: (int(n), int(c), i == c) for i, n, c in zip(ids, linked.sum(axis=1), least)}
    assert {r[0]: tuple(r)[1:] for r in near_duplicate_vectors(frame, 0.93).collect()} == want


def test_search_equals_a_full_sort(vectors):
    rows, frame = vectors
    ids, matrix, _ = _usable(rows)
    scores = np.floor(256 * matrix) @ np.floor(256 * matrix).T
    want = []
    for a, i in enumerate(ids):
        if i % 50 == 0:
            order = [b for b in np.lexsort((ids, -scores[a])) if b != a][:5]
            want += [(i, rank, ids[b], int(scores[a, b])) for rank, b in enumerate(order, 1)]
    got = [tuple(r) for r in top_inner_products(frame, F.col("vec_id") % 50 == 0, 5).collect()]
    assert sorted(r for r in got if r[0] != 2050) == sorted(want)


def test_search_never_broadcasts_the_queries(vectors):
    found = top_inner_products(vectors[1], F.col("vec_id") % 50 == 0, 5)
    assert "Broadcast" not in found._jdf.queryExecution().toString()


def test_queries_searching_in_turns_find_the_same(vectors, monkeypatch):
    want = top_inner_products(vectors[1], F.col("vec_id") % 50 == 0, 5).collect()
    monkeypatch.setattr(vector_search, "TASK_QUERIES", 6)
    monkeypatch.setattr(vector_search, "SHARD_ROWS", 300)
    assert sorted(top_inner_products(vectors[1], F.col("vec_id") % 50 == 0, 5).collect()) == sorted(want)


def test_components_of_chains_stars_and_nothing(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(8, 40)] + [(3, 3), (5, None)]
    got = {r["id"]: r["component_id"] for r in
           connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 100 for i in range(100, 161)} | {i: 7 for i in range(7, 40)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_archives_give_back_every_page(spark, tmp_path):
    pages = [(1, "http://a/ b\n", "<p>é</p>"), (-2, None, "<p>é</p>"), (3, "http://c", None), (9, "http://d", ""),
             (10, "http://e", "x\r\n\r\ny" * 50_000)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    indexed = warc.normalise_archives(warc.write_archives(frame, f"{tmp_path}/a"), f"{tmp_path}/b")
    got = {r["page_id"]: r for r in warc.read_archives(indexed).collect()}
    last = {html or "": max(p for p, _, h in pages if (h or "") == (html or "")) for _, _, html in pages}
    for page, _, html in pages:
        payload, original = (html or "").encode(), last[html or ""]
        r = got[page]
        assert r["payload_bytes"] == len(payload)
        assert r["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (r["record_type"], r["refers_to"]) == (("response", None) if page == original else ("revisit", original))
        assert page != original or bytes(r["payload"]) == payload
    for row in indexed.collect():
        with open(row["archive"], "rb") as archive, open(row["index"]) as index:
            for line in index:
                offset, length, record = line.split()
                archive.seek(int(offset))
                assert record in gzip.decompress(archive.read(int(length))).decode()
