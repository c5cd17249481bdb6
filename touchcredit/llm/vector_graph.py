"""Near-duplicate vectors by range search in a robust-pruned graph.

Every vector joins the shards of its two nearest centres. Within a shard each vector gets
edges to near vectors, but none to one that an edge already leads close to. The lists that a
vector got in different shards are united. Then each shard's vectors are looked up in its
graph: a best-first walk from the medoid finds the neighbourhood, and from there and from the
vector's own edges the search widens while vectors within range turn up. Found pairs are
verified in double precision.

Near vectors can lie on different sides of a border between shards. A sample of vectors is
therefore compared with all others, and as long as the search has found too few of the links
that the sample has, it is repeated with other centres, whose borders run elsewhere.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchcredit.llm.components import connected_components, local_roots
from touchcredit.llm.vectors import is_usable, matrix, pick_pivots

SHARD_ROWS = 1200
MOST_CENTRES = 4096
EDGES = 24
NEAREST = 48
DISTANT = 24
SLACK = 1.2
WALK = 24
#: Searches go on until this share of the audited links is found, or for so many rounds.
GOAL = 0.95
MOST_ROUNDS = 12
#: Rounds made at least where the audit has met too few vectors with links to judge by.
UNSURE_ROUNDS = 4
AUDITED, MOST_AUDITED, LEAST_LINKED = 2000, 8000, 100


def _assign(centres: np.ndarray, first: int):
    """Add the cells of the two nearest centres, numbered from ``first``, to a vector's cells."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                scores, rows = matrix(batch.column("vector")) @ centres.T, np.arange(len(batch))
                near = np.empty((len(batch), min(2, len(centres))), dtype=np.int32)
                for k in range(near.shape[1]):
                    near[:, k] = scores.argmax(1)
                    scores[rows, near[:, k]] = -np.inf
                cells = np.concatenate((matrix(batch.column("cells")), first + np.sort(near, axis=1)), axis=1)
                lists = pa.array(cells.astype(np.int32).tolist(), pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([*batch.columns[:3], lists], ["node", "copies", "vector", "cells"])

    return assign


def build_edges(x: np.ndarray) -> np.ndarray:
    """Robust-pruned out-edges of unit vectors; rows are padded with the vector itself."""
    n = len(x)
    if n == 1:
        return np.zeros((1, 1), dtype=np.int64)
    similar = x @ x.T
    np.fill_diagonal(similar, -np.inf)
    near = np.argsort(-similar, axis=1)[:, : min(NEAREST, n - 1)]
    distant = (np.arange(n)[:, None] + np.random.default_rng(n).integers(1, n, DISTANT)) % n
    candidates = np.concatenate((near, distant), axis=1)
    np.fill_diagonal(similar, 1)
    far = np.sqrt(np.maximum(0, 2 - 2 * similar))
    own = np.take_along_axis(far, candidates, axis=1)
    left, rows, edges = np.ones_like(own, dtype=bool), np.arange(n), np.tile(np.arange(n)[:, None], (1, EDGES))
    for slot in range(EDGES):
        at = np.where(left, own, np.inf).argmin(1)
        alive = left[rows, at]
        chosen = candidates[rows, at]
        edges[alive, slot] = chosen[alive]
        left &= SLACK * far[chosen[:, None], candidates] > own
        left &= candidates != chosen[:, None]
    return edges


def _walk(q: np.ndarray, x: np.ndarray, edges: np.ndarray, start: int) -> np.ndarray:
    """Best-first search from one start for all queries at once; the rows each one ended with."""
    n = len(q)
    q, x = q.astype(np.float32), x.astype(np.float32)
    seen = np.zeros((n, len(x)), dtype=bool)
    seen[:, start] = True
    pool = np.full((n, WALK), start)
    score = np.full((n, WALK), -np.inf, dtype=np.float32)
    score[:, 0] = q @ x[start]
    fresh = score > -np.inf
    while (active := np.flatnonzero(fresh.any(1))).size:
        best = np.where(fresh[active], score[active], -np.inf).argmax(1)
        fresh[active, best] = False
        near = edges[pool[active, best]]
        new = ~seen[active[:, None], near]
        seen[active[:, None], near] = True
        got = np.where(new, np.einsum("ad,ard->ar", q[active], x[near]), -np.inf)
        scores = np.concatenate((score[active], got), axis=1)
        keep = np.argpartition(-scores, WALK - 1, axis=1)[:, :WALK]
        score[active] = np.take_along_axis(scores, keep, axis=1)
        pool[active] = np.take_along_axis(np.concatenate((pool[active], near), axis=1), keep, axis=1)
        fresh[active] = np.take_along_axis(np.concatenate((fresh[active], got > -np.inf), axis=1), keep, axis=1)
    return pool


def range_search(q: np.ndarray, x: np.ndarray, edges: np.ndarray, near: np.ndarray, least: float) -> np.ndarray:
    """Which rows of ``x`` each query finds with a similarity of at least ``least``.

    ``near`` marks rows that each query starts from, besides those that a walk leads to.
    """
    pool = _walk(q, x, edges, int((x @ x.mean(0)).argmax()))
    joined = np.zeros((len(x), len(x)), dtype=np.float32)
    joined[np.arange(len(x))[:, None], edges] = 1
    joined = np.maximum(joined, joined.T)
    found, checked = np.zeros((len(q), len(x)), dtype=bool), np.zeros((len(q), len(x)), dtype=bool)
    reached = near.copy()
    np.put_along_axis(reached, pool, True, axis=1)
    while True:
        rows, columns = np.nonzero(reached & ~checked)
        checked |= reached
        new = np.zeros_like(found)
        for first in range(0, len(rows), 100_000):
            a, b = rows[first : first + 100_000], columns[first : first + 100_000]
            new[a, b] = np.einsum("nd,nd->n", q[a], x[b]) >= least
        found |= new
        growing = np.flatnonzero(new.any(1))
        if not growing.size:
            return found
        reached[:] = False
        reached[growing] = new[growing].astype(np.float32) @ joined > 0


def _build(shard: pa.Table) -> pa.Table:
    nodes = shard["node"].to_numpy()
    edges = nodes[build_edges(matrix(shard["vector"]))]
    return pa.table({"node": pa.array(nodes), "edges": pa.array(edges.tolist(), pa.list_(pa.int64()))})


def _inside(lists: pa.ListArray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Edges that lead to one of ``nodes``, which are sorted: row, slot in its list, and place."""
    sizes, ends = lists.value_lengths().to_numpy(), lists.flatten().to_numpy()
    place = np.minimum(np.searchsorted(nodes, ends), len(nodes) - 1)
    row = np.repeat(np.arange(len(lists)), sizes)
    slot = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    present = nodes[place] == ends
    return row[present], slot[present], place[present]


def _search(shard: pa.Table, least: float) -> pa.Table:
    """Links between two parts of a cell, or within one: how many, and to which root."""
    shard = shard.sort_by("node")
    nodes, x = shard["node"].to_numpy(), matrix(shard["vector"])
    cell, i, j = (shard[name][0].as_py() for name in ("cell", "i", "j"))
    part, lists = shard["part"].to_numpy(), shard["edges"].combine_chunks()
    one, other = np.flatnonzero(part == i), np.flatnonzero(part == j)
    linked = np.zeros((len(nodes), len(nodes)), dtype=bool)
    for asking, asked in [(one, other), (other, one)][: 1 + (i != j)]:
        if len(asking) and len(asked):
            # United lists name vectors of other shards too; those are not here.
            row, slot, place = _inside(lists.take(pa.array(asked)), nodes[asked])
            edges = np.tile(np.arange(len(asked))[:, None], (1, slot.max(initial=0) + 1))
            edges[row, slot] = place
            near = nodes[asking][:, None] == nodes[asked]
            row, _, place = _inside(lists.take(pa.array(asking)), nodes[asked])
            near[row, place] = True
            linked[np.ix_(asking, asked)] = range_search(x[asking], x[asked], edges, near, least)
    linked |= linked.T
    np.fill_diagonal(linked, False)
    roots = nodes[local_roots(linked)]
    # A pair that shares several cells, of this round or earlier ones, counts in the first.
    cells = matrix(shard["cells"])
    for a, b in product(range(cells.shape[1]), repeat=2):
        if a // 2 == b // 2:
            linked &= (cells[:, a, None] != cells[:, b]) | (cells[:, a, None] >= cell)
    links = linked @ shard["copies"].to_numpy()
    return pa.table({"node": pa.array(nodes), "links": pa.array(links), "root": pa.array(roots)})


def _search_shards(placed: DataFrame, first: int, least: float) -> DataFrame:
    """Build and search the graphs of all cells from number ``first`` on."""
    members = placed.withColumn("cell", F.explode(F.filter("cells", lambda c: c >= first)))
    parts = members.groupBy("cell").agg(F.ceil(F.count("*") / (2 * SHARD_ROWS)).cast("int").alias("parts"))
    members = members.join(F.broadcast(parts), "cell").withColumn("part", F.pmod(F.xxhash64("node"), "parts").cast("int"))
    built = members.select("cell", "part", "node", "vector").groupBy("cell", "part").applyInArrow(_build, "node long, edges array<long>")
    united = built.groupBy("node").agg(F.array_distinct(F.flatten(F.collect_list("edges"))).alias("edges"))
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    pairs = members.join(united, "node").withColumn("other", other)
    pairs = pairs.withColumns({"i": F.least("part", "other"), "j": F.greatest("part", "other")})

    def search(shard: pa.Table) -> pa.Table:
        return _search(shard, least)

    return pairs.groupBy("cell", "i", "j").applyInArrow(search, "node long, links long, root long")


def _exact_links(nodes: DataFrame, size: int, least: float) -> DataFrame:
    """All links of ``size`` vectors picked by hash, as ``node, there``; those without any are left out."""
    sample = nodes.orderBy(F.xxhash64("node", F.lit("audit")), "node").limit(size).select("node", "vector").toArrow()
    ids, x = sample["node"].to_numpy(), matrix(sample["vector"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(ids), dtype=np.int64)
        for batch in batches:
            if len(batch):
                others, copies = matrix(batch.column("vector")).T, batch.column("copies").to_numpy()
                for k in range(0, len(ids), 500):
                    row, column = np.nonzero(x[k : k + 500] @ others >= least)
                    away = ids[k + row] != batch.column("node").to_numpy()[column]
                    np.add.at(total, k + row[away], copies[column[away]])
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(total)], ["node", "there"])

    exact = nodes.select("node", "vector", "copies").mapInArrow(compare, "node long, there long")
    return exact.groupBy("node").agg(F.sum("there").alias("there")).where("there > 0")


def _audit(nodes: DataFrame, count: int, least: float) -> tuple[DataFrame, int, bool]:
    """Vectors with their exact number of links, how many these are, and whether they are enough to judge by."""
    size = AUDITED
    while True:
        audited = _exact_links(nodes, size, least).checkpoint()
        linked = audited.count()
        if linked >= LEAST_LINKED or size >= min(count, MOST_AUDITED):
            return audited, linked, linked >= LEAST_LINKED or size >= count
        size *= 4


def _recall(audited: DataFrame, linked: int, found: DataFrame) -> float:
    """Share of its links that the search has found for an audited vector, on average."""
    if not linked:
        return 1.0
    counts = found.join(F.broadcast(audited), "node").groupBy("node", "there").agg(F.sum("links").alias("links"))
    return (counts.agg(F.sum(F.least("there", "links") / F.col("there"))).first()[0] or 0.0) / linked


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.9) -> DataFrame:
    """Link vectors whose cosine is at least ``least``.

    Takes ``vec_id`` and ``vector``; returns for each row ``vec_id``, ``n_links`` (other
    vectors linked directly), ``component_id`` (the smallest id reachable), ``kept``
    (whether that is its own) and ``recall``, the share of its links found for an audited
    vector, on average. The search is repeated until that reaches ``GOAL``; ``recall`` is
    below it only if ``MOST_ROUNDS`` were not enough.

    Defined cases: vectors that are null, empty, zero or hold a null, NaN or infinite
    component link with nothing, and so do rows without an id, which have no component and
    are kept; equal vectors link with each other, rows that repeat an id included; an empty
    table gives an empty result; other columns are ignored.
    """
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("vector").cast("array<double>").alias("vector"))
    usable = F.col("vec_id").isNotNull() & is_usable(F.col("vector")) & F.exists("vector", lambda x: x != 0)
    rows = rows.withColumn("vector", F.when(usable, F.col("vector"))).withColumn("length", length)
    rows = rows.select("vec_id", F.transform("vector", lambda x: x / F.col("length")).alias("vector")).checkpoint()
    nodes = rows.where("vector IS NOT NULL").groupBy("vector").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    nodes = nodes.select("node", "copies", "vector").checkpoint()
    count = nodes.count()
    if not count:
        return rows.selectExpr("vec_id", "0L AS n_links", "vec_id AS component_id", "true AS kept", "1D AS recall")
    audited, linked, sure = _audit(nodes, count, least)
    placed, found = nodes.withColumn("cells", F.array().cast("array<int>")), None
    for number in range(MOST_ROUNDS):
        first = number * MOST_CENTRES
        centres = pick_pivots(nodes, min(MOST_CENTRES, 1 + 2 * count // SHARD_ROWS), number)
        placed = placed.mapInArrow(_assign(centres, first), "node long, copies long, vector array<double>, cells array<int>").checkpoint()
        links = _search_shards(placed, first, least).checkpoint()
        found = links if found is None else found.unionByName(links)
        recall = _recall(audited, linked, found)
        if len(centres) <= 2 or recall >= GOAL and (sure or number + 1 >= UNSURE_ROUNDS):
            break
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(found.where("node != root").select("node", "root"))
    results = nodes.join(counts, "node", "left").join(components, "node", "left").select(
        "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component")
    )
    component = F.when(F.col("vec_id").isNotNull(), F.coalesce("component", "vec_id"))
    return rows.join(results, "vector", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
        F.lit(recall).alias("recall"),
    )
