"""Quality selection by importance resampling.

Two bag-of-n-gram models over hashed word and word-pair features are counted: one from
documents labelled good (the target), one from all documents (the raw text). A document's
log weight is the log ratio of its probability under the two. Documents are then drawn
without replacement, in proportion to their weights, by keeping the largest sums of log
weight and Gumbel noise. How many to draw is read off labelled documents held out of the
target model.

Defined cases: null and empty texts have log weight 0 and compete like any other row; a
null ``doc_id`` takes part, unlabelled; repeated rows get equal keys and are kept or
dropped together; a table without labels keeps every row. Columns other than ``doc_id``
and ``text`` are carried along untouched.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchcredit.llm import text as words

BUCKETS = 1 << 14
LABELLED_ROWS = 20_000
GOOD_RECALL = 0.998
_REPEAT = np.uint64(0x5851F42D4C957F2D)
KEY_BINS = 1 << 14


class Selection(NamedTuple):
    """A fitted selection: per-bucket log ratios and the smallest key that is drawn."""

    log_ratio: np.ndarray
    smallest_key: float


def _features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words and neighbouring pairs, and the text that each belongs to."""
    runs = words.hash_runs([t.lower() for t in texts], words.WORDS_AND_PUNCTUATION)
    owner = np.repeat(np.arange(len(texts)), np.diff(runs.starts))
    left, right = runs.hashes[:-1], runs.hashes[1:]
    pairs = np.where(left == right, _REPEAT, words.mix(left * np.uint64(3) + right))
    together = owner[1:] == owner[:-1]
    hashes = np.concatenate((runs.hashes, pairs[together]))
    return (hashes % np.uint64(BUCKETS)).astype(np.int64), np.concatenate((owner, owner[1:][together]))


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    raw = np.zeros(BUCKETS, dtype=np.int64)
    target = np.zeros(BUCKETS, dtype=np.int64)
    for batch in batches:
        is_target = np.array(batch.column("is_target").to_pylist(), dtype=bool)
        for first, texts in words.chunks(batch.column("text").to_pylist()):
            buckets, owner = _features(texts)
            raw += np.bincount(buckets, minlength=BUCKETS)
            target += np.bincount(buckets[is_target[first + owner]], minlength=BUCKETS)
    seen = np.flatnonzero(raw)
    yield pa.RecordBatch.from_arrays(
        [pa.array(seen), pa.array(raw[seen]), pa.array(target[seen])], ["bucket", "raw", "target"]
    )


def labelled_sample(labels: DataFrame, rows: int = LABELLED_ROWS) -> DataFrame:
    """At most ``rows`` labelled ids in an order fixed by hash; half are held out."""
    return (
        labels.where("doc_id IS NOT NULL AND quality IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(rows)
        .withColumn("held_out", F.pmod(F.xxhash64("doc_id", F.lit("held out")), F.lit(2)) == 1)
    )


def log_ratios(docs: DataFrame, sample: DataFrame) -> np.ndarray:
    """Log ratio of target to raw probability for every bucket."""
    good = sample.where("quality = 1 AND NOT held_out").select("doc_id", F.lit(True).alias("is_target"))
    rows = (
        docs.select("doc_id", "text")
        .join(F.broadcast(good), "doc_id", "left")
        .select("text", F.coalesce("is_target", F.lit(False)).alias("is_target"))
        .mapInArrow(_counts, "bucket long, raw long, target long")
        .groupBy("bucket")
        .agg(F.sum("raw").alias("raw"), F.sum("target").alias("target"))
        .collect()
    )
    raw, target = np.ones(BUCKETS), np.ones(BUCKETS)
    for bucket, in_raw, in_target in rows:
        raw[bucket] += in_raw
        target[bucket] += in_target
    if target.sum() == BUCKETS:
        return np.zeros(BUCKETS)
    return np.log(target / target.sum()) - np.log(raw / raw.sum())


def log_weight(text: Column, log_ratio: np.ndarray) -> Column:
    """Sum of the log ratios of a text's words and word pairs."""

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for series in texts:
            out = np.zeros(len(series))
            for first, chunk in words.chunks(series.tolist()):
                buckets, owner = _features(chunk)
                out[first : first + len(chunk)] = np.bincount(owner, log_ratio[buckets], len(chunk))
            yield pd.Series(out)

    return score(text)


def gumbel(*key: Column | str) -> Column:
    """Standard Gumbel noise that depends on the key alone, so reruns agree."""
    uniform = (F.shiftrightunsigned(F.xxhash64(*key, F.lit("gumbel")), 11) + 0.5) / float(1 << 53)
    return -F.log(-F.log(uniform))


def scored(docs: DataFrame, log_ratio: np.ndarray) -> DataFrame:
    """The documents with ``log_weight`` and ``sample_key``, its sum with Gumbel noise."""
    weighed = docs.withColumn("log_weight", log_weight(F.col("text"), log_ratio))
    return weighed.withColumn("sample_key", F.col("log_weight") + gumbel("doc_id", "text"))


def kth_largest_key(keys: DataFrame, k: int) -> float:
    """The k-th largest ``sample_key``, the smallest where there are fewer.

    Each round counts the keys in bins of equal width and goes on in the bin that holds the
    k-th, until all keys there are equal. A round returns at most ``KEY_BINS`` rows.
    """
    low, high = keys.agg(F.min("sample_key"), F.max("sample_key")).first()
    if low is None:
        return float("-inf")
    while low < high:
        place = F.floor((F.col("sample_key") - low) / ((high - low) / KEY_BINS))
        inside = keys.where(F.col("sample_key").between(low, high)).groupBy(F.least(place, F.lit(KEY_BINS - 1)).alias("bin"))
        for _, count, low, high in sorted(inside.agg(F.count("*"), F.min("sample_key"), F.max("sample_key")).collect(), reverse=True):
            if k <= count:
                break
            k -= count
    return low


def fit(docs: DataFrame, labels: DataFrame) -> tuple[Selection, DataFrame]:
    """Fit the selection; also returns each document's stored ``doc_id`` and scores.

    The number drawn is the number of documents whose log weight reaches the value that
    ``GOOD_RECALL`` of the held-out good documents reach.
    """
    sample = labelled_sample(labels).checkpoint()
    log_ratio = log_ratios(docs, sample)
    scores = scored(docs, log_ratio).select("doc_id", "log_weight", "sample_key").checkpoint()
    held_out = sample.where("held_out AND quality = 1").select("doc_id")
    good = [r[0] for r in scores.join(F.broadcast(held_out), "doc_id").groupBy("doc_id").agg(F.min("log_weight")).select("min(log_weight)").collect()]
    if not good:
        return Selection(log_ratio, float("-inf")), scores
    least = float(np.quantile(good, 1 - GOOD_RECALL))
    drawn = scores.where(F.col("log_weight") >= least).count()
    return Selection(log_ratio, kth_largest_key(scores, drawn)), scores


def select_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The drawn documents, with the columns they came with."""
    selection, _ = fit(docs, labels)
    key = log_weight(F.col("text"), selection.log_ratio) + gumbel("doc_id", "text")
    return docs.where(key >= selection.smallest_key)
