"""Mixing of document sources to target weights by pivotal dependent rounding.

Each source gets a target number of words. Dividing it by the source's size says how many
copies of each document the mix should hold, mostly a fraction. Fractions are settled in
pairs: one document hands words to the other, in a random direction that keeps both
expectations, until one of them has a whole number of copies. Groups of up to about 64
documents settle at once and pass on at most one open document each, so a tree of a few
steps settles any number. Within a source only the last open document moves the total.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
FAN_IN = 64
BROADCAST_SOURCES = 10_000
_WHOLE = 1e-9


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: float = MOST_COPIES) -> DataFrame:
    """Target words of each source: ``source, documents, source_size, target``.

    Sources in code point order, null last, take the weights in turn. They share the words
    of all documents by weight; none gets more than ``most`` times its own words, and what
    that leaves over is shared again. With sources ordered by the share at which they hit
    that limit, one running sum finds the common share of the others.
    """
    sources = sized.groupBy("source").agg(F.count("*").alias("documents"), F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    order = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(0))
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    return (
        sources.withColumn("weight", F.get(F.array(*(F.lit(float(w)) for w in weights)), F.pmod(turn, F.lit(len(weights)))))
        .withColumn("limit", F.col("source_size") * float(most))
        .withColumn("full_at", F.col("limit") / F.col("weight"))
        .withColumn("share", left / F.sum("weight").over(after))
        .withColumn("share", F.max(F.when(F.col("share") <= F.col("full_at"), F.col("share"))).over(everything))
        .withColumn("target", F.least(F.col("limit"), F.coalesce(F.col("share") * F.col("weight"), F.col("limit"))))
        .select("source", "documents", "source_size", "target")
    )


def _uniform(*key: Column | str) -> Column:
    return (F.shiftrightunsigned(F.xxhash64(*key), 11) + 0.5) / float(1 << 53)


def _settle_pair(state: Column, item: Column) -> Column:
    """Move words between the open document and the next until one has a whole copy number."""
    held = state["open"]
    gain = F.least(held["size"] * (1 - held["part"]), item["size"] * item["part"])
    loss = F.least(held["size"] * held["part"], item["size"] * (1 - item["part"]))
    moved = F.when(item["draw"] * (gain + loss) < loss, gain).otherwise(-loss)

    def updated(document: Column, words: Column) -> Column:
        part = document["part"] + words / document["size"]
        part = F.when(part < _WHOLE, 0.0).when(part > 1 - _WHOLE, 1.0).otherwise(part)
        return document.withField("part", part)

    both = F.array(updated(held, moved), updated(item, -moved))
    settled = F.struct(
        F.get(F.filter(both, _is_open), F.lit(0)).alias("open"),
        F.concat(state["done"], F.filter(both, lambda d: ~_is_open(d))).alias("done"),
    )
    return F.when(held.isNull(), F.struct(item.alias("open"), state["done"].alias("done"))).otherwise(settled)


def _is_open(document: Column) -> Column:
    return (document["part"] > 0) & (document["part"] < 1)


def _settle_groups(documents: DataFrame, step: int) -> DataFrame:
    """Settle each group of a source; at most one document of each stays open."""
    item = F.struct(
        F.xxhash64("doc_id", "text_hash", "nth", F.lit("place")).alias("place"),
        "doc_id", "text_hash", "nth", "size", "part", "whole",
        _uniform("doc_id", "text_hash", "nth", F.lit(step)).alias("draw"),
    )
    grouped = documents.groupBy("source", "group").agg(F.sort_array(F.collect_list(item)).alias("items"))
    none = F.filter("items", lambda d: F.lit(False))
    start = F.struct(F.get(none, F.lit(0)).alias("open"), none.alias("done"))
    settled = F.aggregate(
        "items", start, _settle_pair,
        lambda s: F.concat(s["done"], F.filter(F.array(s["open"]), lambda d: d.isNotNull())),
    )
    return grouped.select("source", "group", F.inline(settled)).drop("place", "draw")


def mixing_plan(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: float = MOST_COPIES) -> DataFrame:
    """How often the mix takes each document.

    One row per row of ``docs`` (``doc_id``, ``text``, ``source``): ``doc_id``,
    ``text_hash``, ``source``, ``size`` in words, ``source_size``, ``target`` (both of the
    source) and ``copies``, between 0 and ``most``. Reruns agree.

    Defined cases: null is a source like any other; texts without words don't move any
    total and are taken as often as the source's copy number rounded down; repeated rows
    are settled one by one; an empty table gives an empty result.
    """
    sized = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "source", word_count(F.col("text")).alias("size"))
    # Numbered, equal rows are spread over groups like all others.
    sized = sized.withColumn("nth", F.row_number().over(Window.partitionBy("doc_id", "text_hash", "source").orderBy("size"))).checkpoint()
    sources = source_targets(sized, weights, most).checkpoint()
    n_sources, largest = sources.agg(F.count("*"), F.max("documents")).first()
    rates = F.broadcast(sources) if n_sources <= BROADCAST_SOURCES else sources
    rates = rates.withColumnRenamed("source", "_source")
    copies = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    groups = F.ceil(F.col("documents") / FAN_IN)
    planned = (
        sized.join(rates, F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("whole", F.floor(copies + _WHOLE))
        .withColumn("part", F.greatest(copies - F.col("whole"), F.lit(0.0)))
        .withColumn("part", F.when((F.col("size") == 0) | (F.col("part") < _WHOLE), 0.0).otherwise(F.col("part")))
        .withColumn("group", F.pmod(F.xxhash64("doc_id", "text_hash", "nth", F.lit("group")), groups))
        .select("source", "group", "doc_id", "text_hash", "nth", "size", "part", "whole")
    )
    settled = planned.where("part = 0")
    unsettled = planned.where("part > 0")
    for step in range(1 + math.ceil(math.log(max(largest or 1, FAN_IN), FAN_IN))):
        round_ = _settle_groups(unsettled, step).checkpoint()
        settled = settled.unionByName(round_.where("part IN (0, 1)"))
        unsettled = round_.where("part NOT IN (0, 1)").withColumn("group", F.floor(F.col("group") / FAN_IN))
    nearest = F.round("part")  # one document per source: at most half its words off the target
    return (
        settled.unionByName(unsettled.withColumn("part", nearest))
        .withColumn("copies", (F.col("whole") + F.col("part")).cast("long"))
        .join(rates, F.col("source").eqNullSafe(F.col("_source")))
        .select("doc_id", "text_hash", "source", "size", "source_size", "target", "copies")
    )


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: float = MOST_COPIES) -> DataFrame:
    """The documents, each as often as :func:`mixing_plan` takes it, with their own columns."""
    key = ["doc_id", "text_hash", "source"]
    nth = F.row_number().over(Window.partitionBy(*key).orderBy(F.lit(0))).alias("nth")
    plan = mixing_plan(docs, weights, most).select(*key, nth, "copies").where("copies > 0")
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "source", F.struct("*").alias("row")).select("*", nth)
    same = [F.col(f"r.{c}").eqNullSafe(F.col(f"p.{c}")) for c in (*key, "nth")]
    taken = rows.alias("r").join(plan.alias("p"), same).select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return taken.select("row.*")
