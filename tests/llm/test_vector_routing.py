"""Which rows the vector search copies. The vectors are made up for the test."""

from __future__ import annotations

import numpy as np

from touchcredit.llm import voronoi_topk


def test_data_goes_only_to_query_groups_that_need_it(spark, monkeypatch):
    monkeypatch.setattr(voronoi_topk, "BLOCK_ROWS", 100)
    rng = np.random.default_rng(3)
    x = rng.integers(-20, 21, (1600, 8))
    x[np.arange(1600), np.arange(1600) % 8] += 1000
    vectors = spark.createDataFrame([(i, row) for i, row in enumerate(x.tolist())], "vec_id long, vector array<long>")
    queries = vectors.where("vec_id % 2 = 0")

    sent, placed = voronoi_topk._route(vectors, queries, 5)
    groups = sent.select("group").distinct().count()
    assert groups >= 8
    assert placed.count() < 1600 * groups / 3

    scores = x @ x.T
    np.fill_diagonal(scores, -(1 << 40))
    expected = {(q, r + 1): (i, scores[q, i]) for q in range(0, 1600, 2) for r, i in enumerate(np.argsort(-scores[q], kind="stable")[:5])}
    found = {(r.query_id, r.rank): (r.vec_id, r.score) for r in voronoi_topk.top_k(vectors, queries, 5).collect()}
    assert found == expected
