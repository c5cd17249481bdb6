"""Near-duplicate documents by circulant MinHash and exact Jaccard similarity.

Every distinct set of word shingles gets one signature. Two fixed permutations of the
32-bit integers make all its coordinates: the first scrambles a shingle, the second is
applied after a circular shift by the coordinate's number, and the smallest value counts.
Sets that agree on one band of coordinates become candidates. Candidates form groups, and
within a group all sets are compared exactly, in blocks of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchcredit.llm import text as words
from touchcredit.llm.components import connected_components, local_roots

ROWS_PER_BAND = 8
MISSED_AT_THRESHOLD = 1e-5
BLOCK_SETS = 500
BLOCK_SHINGLES = 1_000_000
_PROFILE = "doc_id long, text_hash long, n_shingles long, set_a long, set_b long, bands array<long>"


def bands_for(percent: int) -> int:
    """Bands needed so that a pair just at the threshold is missed once in 100,000 times."""
    agree = (percent / 100) ** ROWS_PER_BAND
    return math.ceil(math.log(MISSED_AT_THRESHOLD) / math.log1p(-agree)) if agree < 1 else 1


def circulant_signatures(sets: words.Runs, coordinates: int) -> np.ndarray:
    """One row per coordinate, one column per non-empty set."""
    starts = sets.starts[:-1][np.diff(sets.starts) > 0]
    out = np.empty((coordinates, len(starts)), dtype=np.uint32)
    if not len(starts):
        return out
    factor = np.uint32(0x85EBCA6B)
    first = (words.mix(sets.hashes) >> np.uint64(32)).astype(np.uint32) * factor
    value, high = np.empty_like(first), np.empty_like(first)
    for k in range(coordinates):
        np.add(first, np.uint32(k * 0x85EBCA6B & 0xFFFFFFFF), out=value)
        np.right_shift(value, np.uint32(15), out=high)
        np.bitwise_xor(value, high, out=value)
        np.multiply(value, np.uint32(0xC2B2AE35), out=value)
        out[k] = np.minimum.reduceat(value, starts)
    return out


def _band_hashes(signatures: np.ndarray, bands: int) -> np.ndarray:
    out = np.empty((signatures.shape[1], bands), dtype=np.uint64)
    for band in range(bands):
        value = np.full(signatures.shape[1], band, dtype=np.uint64)
        for row in signatures[band * ROWS_PER_BAND : (band + 1) * ROWS_PER_BAND]:
            value = words.mix(value * np.uint64(0x9E3779B97F4A7C15) + row)
        out[:, band] = value
    return out


def _profiles(batches: Iterator[pa.RecordBatch], shingle: int, bands: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, texts in words.chunks(batch.column("text").to_pylist()):
            sets = words.distinct(words.hash_shingles([t.lower() for t in texts], shingle))
            sizes = np.diff(sets.starts)
            full = sizes > 0
            sums = np.zeros((2, len(texts)), dtype=np.uint64)
            hashes = np.zeros((len(texts), bands), dtype=np.uint64)
            if full.any():
                at = sets.starts[:-1][full]
                sums[0, full] = np.add.reduceat(words.mix(sets.hashes), at)
                sums[1, full] = np.add.reduceat(words.mix(~sets.hashes), at)
                hashes[full] = _band_hashes(circulant_signatures(sets, bands * ROWS_PER_BAND), bands)
            lists = pa.ListArray.from_arrays(
                pa.array(np.arange(len(texts) + 1, dtype=np.int32) * bands), pa.array(hashes.view(np.int64).ravel())
            )
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch.column(c).slice(first, len(texts)) for c in ("doc_id", "text_hash")),
                    pa.array(sizes), pa.array(sums[0].view(np.int64)), pa.array(sums[1].view(np.int64)), lists,
                ],
                ["doc_id", "text_hash", "n_shingles", "set_a", "set_b", "bands"],
            )


def _linked(owner: np.ndarray, tokens: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """Which sets reach the similarity, from exact intersection sizes."""
    _, column, uses = np.unique(tokens, return_inverse=True, return_counts=True)
    shared = uses[column] > 1
    owner, column = owner[shared], np.unique(column[shared], return_inverse=True)[1]
    n = len(sizes)
    common = np.zeros((n, n), dtype=np.float64)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    for begin in range(0, int(column[-1]) + 1 if len(column) else 0, 2048):
        a, b = np.searchsorted(column, (begin, begin + 2048))
        part = np.zeros((n, 2048), dtype=np.float32)
        part[owner[a:b], column[a:b] - begin] = 1
        common += part @ part.T
    union = sizes[:, None] + sizes[None, :] - common
    return 100 * common >= percent * union


def _compare(pdf: pd.DataFrame, shingle: int, percent: int) -> pd.DataFrame:
    """Links of one block of a candidate group, as links to each part's smallest node."""
    # Hashing needs many times a text's size, so it goes by chunks; only the sets stay.
    sets = [words.distinct(words.hash_shingles([t.lower() for t in texts], shingle)) for _, texts in words.chunks(pdf["text"].tolist())]
    sizes = np.concatenate([np.diff(s.starts) for s in sets])
    hashes = np.concatenate([s.hashes for s in sets])
    roots = local_roots(_linked(np.repeat(np.arange(len(sizes)), sizes), hashes, sizes, percent))
    node = pdf["node"].to_numpy()
    away = node != node[roots]
    return pd.DataFrame({"a": node[away], "b": node[roots][away]}).drop_duplicates()


def _grouped(docs: DataFrame, shingle: int, percent: int, which: str = "true") -> tuple[DataFrame, DataFrame]:
    """Profiles of all rows, and the distinct sets of those that meet ``which``, each with its group.

    A set's ``first`` is its smallest row, as ``unnamed, doc_id, text_hash``: rows without a
    ``doc_id`` come last. ``group`` is a number without further meaning.
    """
    bands = bands_for(percent)

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        return _compare(block, shingle, percent)

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    texts = texts.withColumn("text_hash", F.xxhash64("text"))
    profiles = texts.mapInArrow(partial(_profiles, shingle=shingle, bands=bands), _PROFILE).checkpoint()
    # Equal sets are one node from here on. Ids can repeat, so nodes get numbers of their own.
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    sets = (
        profiles.where(f"n_shingles > 0 AND ({which})")
        .groupBy("set_a", "set_b")
        .agg(F.min(row).alias("first"), F.max("n_shingles").alias("size"), F.any_value("bands").alias("bands"))
        .withColumn("node", F.monotonically_increasing_id())
        .checkpoint()
    )
    hashes = sets.select("node", F.explode("bands").alias("band"))
    buckets = hashes.groupBy("band").agg(F.min("node").alias("least"), F.max("node").alias("most"))
    candidates = hashes.join(buckets.where("least < most"), "band").where("node != least").select("node", "least")
    groups = connected_components(candidates).withColumnRenamed("component", "group")
    compared = sets.select("node", "size", "first.doc_id", "first.text_hash").join(groups, "node")
    # One row's text stands for its set, however often the row is repeated.
    same = F.col("t.doc_id").eqNullSafe(F.col("c.doc_id")) & (F.col("t.text_hash") == F.col("c.text_hash"))
    shown = texts.alias("t").join(compared.alias("c"), same).groupBy("node").agg(F.any_value("text").alias("text"))
    links = (
        shown.join(_blocks(compared), "node")
        .groupBy("group", "i", "j")
        .applyInPandas(compare, "a long, b long")
    )
    components = connected_components(links).withColumnRenamed("component", "group")
    return profiles, sets.join(components, "node", "left").select("set_a", "set_b", "first", F.coalesce("group", "node").alias("group"))


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose word-shingle sets have a Jaccard similarity of ``percent`` or more.

    Words are split at ASCII white space, A-Z in lower case. Fewer words than ``shingle``
    make one shingle. Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    ``doc_id`` that can be reached over links), ``kept`` (whether that is its own id) and
    ``text_hash``, Spark's ``xxhash64`` of the text.

    Defined cases: null, empty and blank texts link with nothing; rows that repeat a
    ``doc_id`` are judged by their own texts; rows without a ``doc_id`` link with nothing,
    have no component and are kept; other columns are ignored; an empty table gives an empty result.
    """
    profiles, sets = _grouped(docs, shingle, percent, "doc_id IS NOT NULL")
    smallest = sets.groupBy("group").agg(F.min("first.doc_id").alias("component"))
    components = sets.join(smallest, "group").select("set_a", "set_b", "component")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return (
        profiles.join(components, ["set_a", "set_b"], "left")
        .withColumn("component_id", component)
        .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"), "text_hash")
    )


def _blocks(sized: DataFrame) -> DataFrame:
    """Deal the sets of each group to parts of bounded size, and pair the parts: ``group, i, j``."""
    parts = sized.groupBy("group").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK_SETS, F.sum("size") / BLOCK_SHINGLES)).cast("int").alias("parts")
    )
    return (
        sized.join(parts, "group")
        .withColumn("part", F.pmod(F.xxhash64("node"), "parts").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select("node", "group", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"))
        .distinct()
    )


def drop_near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """The documents without near copies: one stays of each group, as it came.

    Rows are told apart by ``doc_id`` and text, so different texts under one id are judged
    each by itself, and so are rows without an id. Of a group the smallest id stays, and a row
    without one only if no other has any. Blank texts have no near copies. All columns are
    carried along as they are.
    """
    profiles, sets = _grouped(docs, shingle, percent)
    firsts = sets.groupBy("group").agg(F.min("first").alias("first")).select("first.doc_id", "first.text_hash")
    kept = firsts.unionByName(profiles.where("n_shingles = 0").select("doc_id", "text_hash"))
    marked = docs.select(F.struct("*").alias("row"), "doc_id", F.xxhash64(F.col("text").cast("string")).alias("text_hash"))
    same = F.col("d.doc_id").eqNullSafe(F.col("k.doc_id")) & (F.col("d.text_hash") == F.col("k.text_hash"))
    one = marked.alias("d").join(kept.alias("k"), same, "left_semi").dropDuplicates(["doc_id", "text_hash"])
    return one.select("row.*")
