"""Exact top-k search by inner product as a Voronoi join.

Vectors go to the cell of their nearest pivot. A cell's summary, its size and radius,
bounds every score a query can reach there: the pivot's score plus or minus the query's
length times the radius. The lower bounds of enough cells give a score that a query's k-th
hit reaches for certain, so cells whose upper bound stays below it are not searched. Cells
are packed into blocks of bounded size, and large cells are cut. Queries are grouped by
their own cells in the same way. A block is copied only to the groups with a query that
needs it, and each pair of block and group is solved locally.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchcredit.llm.vectors import is_usable, matrix, pick_pivots

PIVOTS = 128
BLOCK_ROWS = 8192
EXACT_IN_DOUBLE = float(1 << 53)
_IN_CELL = "vec_id long, vector array<long>, cell int, radius double"


def _chained(pivots: np.ndarray) -> np.ndarray:
    """Each pivot followed by the nearest one left, so that cells with close numbers lie close."""
    order, left = [0], list(range(1, len(pivots)))
    while left:
        far = ((pivots[left] - pivots[order[-1]]) ** 2).sum(1)
        order.append(left.pop(int(far.argmin())))
    return pivots[order]


def _assign(pivots: np.ndarray):
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                x = matrix(batch.column("vector")).astype(np.float64)
                far = (x**2).sum(1)[:, None] - 2 * x @ pivots.T + (pivots**2).sum(1)
                cell = far.argmin(1).astype(np.int32)
                radius = np.linalg.norm(x - pivots[cell], axis=1)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell), pa.array(radius)], ["vec_id", "vector", "cell", "radius"])

    return assign


def _blocks(summaries: list) -> dict[int, tuple[int, int]]:
    """For each cell its first block and number of parts; small cells with close numbers share a block."""
    out, block, room = {}, -1, 0
    for cell, rows, _ in sorted(summaries):
        parts = -(-rows // BLOCK_ROWS)
        if parts == 1 and rows <= room:
            room -= rows
        else:
            block, room = block + 1, BLOCK_ROWS - rows if parts == 1 else 0
        out[cell] = (block, parts)
        block += parts - 1
    return out


def _dealt(blocks: dict[int, tuple[int, int]]) -> Column:
    """The block of a row, from its cell and id."""
    first = F.create_map(*(F.lit(x) for cell, (block, _) in blocks.items() for x in (cell, block)))
    parts = F.create_map(*(F.lit(x) for cell, (_, count) in blocks.items() for x in (cell, count)))
    return (first[F.col("cell")] + F.pmod(F.xxhash64("vec_id"), parts[F.col("cell")])).cast("int")


def _solve(queries: pa.Table, data: pa.Table, k: int) -> pa.Table:
    """Best k rows of one block for each of its queries, ties to the smaller id."""
    out = []
    if len(queries) and len(data):
        ids = data["vec_id"].to_numpy()
        order = np.argsort(ids, kind="stable")
        ids, x = ids[order], matrix(data["vector"])[order]
        q, q_ids = matrix(queries["vector"]), queries["vec_id"].to_numpy()
        largest = float(np.abs(q).max()) * float(np.abs(x).max()) * x.shape[1]
        kind = np.float64 if largest < EXACT_IN_DOUBLE else np.int64
        x = x.astype(kind).T
        for first in range(0, len(q), 256):
            scores = (q[first : first + 256].astype(kind) @ x).astype(np.int64)
            own = q_ids[first : first + 256]
            best = np.argsort(-scores, axis=1, kind="stable")[:, : k + 1]
            hits, top = ids[best], np.take_along_axis(scores, best, axis=1)
            other = hits != own[:, None]
            other &= np.cumsum(other, axis=1) <= k
            out.append((np.repeat(own, other.sum(1)), hits[other], top[other]))
    columns = [np.concatenate(c) for c in zip(*out)] if out else [np.empty(0, np.int64)] * 3
    return pa.table(dict(zip(("query_id", "vec_id", "score"), map(pa.array, columns))))


def _route(data: DataFrame, asked: DataFrame, k: int) -> tuple[DataFrame, DataFrame] | None:
    """Queries and data rows, each copied to every ``block, group`` pair that has to see it."""
    pivots = pick_pivots(data, PIVOTS)
    if not len(pivots):
        return None
    pivots = _chained(pivots)
    cells = data.mapInArrow(_assign(pivots), _IN_CELL).checkpoint()
    summaries = [tuple(r) for r in cells.groupBy("cell").agg(F.count("*"), F.max("radius")).collect()]
    blocks = _blocks(summaries)
    asked = asked.mapInArrow(_assign(pivots), _IN_CELL).checkpoint()
    groups = _blocks([tuple(r) for r in asked.groupBy("cell").agg(F.count("*"), F.max("radius")).collect()])
    if not groups:
        return None
    used = np.array([cell for cell, _, _ in summaries])
    rows, radii = np.array([n for _, n, _ in summaries]), np.array([r for _, _, r in summaries])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            q = matrix(batch.column("vector")).astype(np.float64)
            middle, reach = q @ pivots[used].T, np.linalg.norm(q, axis=1)[:, None] * radii * (1 + 1e-9) + 1e-6
            order = np.argsort(reach - middle, axis=1)
            enough = (np.cumsum(rows[order], axis=1) > k).argmax(1)  # one more, as the query may be among them
            sure = np.take_along_axis(middle - reach, order, axis=1)[np.arange(len(q)), enough]
            sure[rows.sum() <= k] = -np.inf
            needed = middle + reach >= sure[:, None]
            wanted = [sorted({blocks[c][0] + p for c in used[row] for p in range(blocks[c][1])}) for row in needed]
            columns = [batch.column(c) for c in ("vec_id", "vector", "cell")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(wanted, pa.list_(pa.int32()))], ["vec_id", "vector", "cell", "blocks"])

    searches = asked.mapInArrow(search, "vec_id long, vector array<long>, cell int, blocks array<int>").checkpoint()
    target = _dealt(groups).alias("group"), F.explode("blocks").alias("block")
    placed = cells.select("vec_id", "vector", _dealt(blocks).alias("block"))
    return searches.select("vec_id", "vector", *target), placed.join(searches.select(*target).distinct(), "block")


def top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` rows of largest inner product for each query: ``query_id, rank, vec_id, score``.

    Both tables have ``vec_id`` and an integer ``vector``; all vectors have one length.
    Ranks start at 1 and ties go to the smaller ``vec_id``. A query finds no row of its own
    id. Scores must fit 64 bits.

    Defined cases: rows without an id, and null or empty vectors or those with a null
    component, take no part; of rows that repeat an id and vector one counts; fewer than
    ``k`` candidates are all returned; empty tables give an empty result; other columns are
    ignored.
    """
    usable = F.col("vec_id").isNotNull() & is_usable(F.col("vector"))
    columns = [F.col("vec_id").cast("long").alias("vec_id"), F.col("vector").cast("array<long>").alias("vector")]
    data = vectors.where(usable).select(columns).distinct()
    asked = queries.where(usable).select(columns).distinct()
    routed = _route(data, asked, k)
    if routed is None:
        return asked.selectExpr("vec_id AS query_id", "1 AS rank", "vec_id", "0L AS score").limit(0)
    sent, placed = routed

    def solve(left: pa.Table, right: pa.Table) -> pa.Table:
        return _solve(left, right, k)

    hits = sent.groupBy("block", "group").cogroup(placed.groupBy("block", "group"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        hits.applyInArrow(solve, "query_id long, vec_id long, score long")
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
