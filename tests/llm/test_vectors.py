"""Vector operators against brute force."""

from __future__ import annotations

import numpy as np

from touchcredit.llm import vector_graph, voronoi_topk
from touchcredit.llm.components import connected_components

SCHEMA = "vec_id long, vector array<double>, cell string"


def made_up_vectors(seed=1, n=900, d=16):
    """Random vectors, pairs of near copies, one large tight group and equal vectors."""
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, d))
    x[100:200] = x[:100] + rng.normal(scale=0.05, size=(100, d))
    x[200:500] = x[0] + rng.normal(scale=0.03, size=(300, d))
    x[500:520] = x[3]
    return x


def test_top_k_matches_brute_force(spark):
    x = np.floor(8 * made_up_vectors()).astype(int)
    odd = [(5000, None), (5001, []), (5020, [None] * 16), (None, [1] * 16)]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + odd
    data = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = sorted(map(tuple, voronoi_topk.top_k(data, data.where("vec_id % 20 = 0"), 7).collect()))
    want = []
    for q in range(0, len(x), 20):
        scores = x @ x[q]
        best = [i for i in np.argsort(-scores, kind="stable") if i != q][:7]
        want += [(q, rank, int(i), int(scores[i])) for rank, i in enumerate(best, 1)]
    assert got == sorted(want)
    assert voronoi_topk.top_k(data.limit(0), data, 3).count() == 0
    few = data.where("vec_id < 3")
    assert voronoi_topk.top_k(few, few, 20).count() == 6


def test_near_duplicate_vectors_match_brute_force(spark):
    x = made_up_vectors()
    odd = [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (5003, []), (None, [1.0] * 16)]
    rows = [(i, v.tolist(), "c") for i, v in enumerate(x)] + [(i, v, None) for i, v in odd]
    result = vector_graph.near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    got = {r.vec_id: r for r in result}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    links = linked.sum(1) - 1
    found = np.array([got[i].n_links for i in range(len(x))])
    assert (found <= links).all() and found.sum() >= 0.98 * links.sum()
    assert result[0].recall >= 0.9
    assert all(linked[i].any() and got[i].component_id <= i for i in range(len(x)))
    assert all((r.n_links, r.component_id, r.kept) == (0, i, True) for i, r in got.items() if i is None or i >= 5000)
    assert vector_graph.near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_links_across_many_shards_are_found_once(spark, monkeypatch):
    monkeypatch.setattr(vector_graph, "SHARD_ROWS", 50)
    rng = np.random.default_rng(5)
    x = rng.normal(size=(4000, 32))
    x[2000:] = x[:2000] + rng.normal(scale=0.42, size=(2000, 32))
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(1) - 1
    rows = [(i, v.tolist(), "c") for i, v in enumerate(x)]
    result = vector_graph.near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    found = np.array([r.n_links for r in sorted(result)])
    assert links.sum() > 1000 and (found <= links).all()
    assert found.sum() >= 0.93 * links.sum()
    assert abs(result[0].recall - found.sum() / links.sum()) < 0.04


def test_connected_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 140)] + [(200, 201), (201, 200), (7, 7)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {i: 0 for i in range(31)} | {i: 100 for i in range(100, 140)} | {200: 200, 201: 200}
