"""How far a channel's share rests on chance or on a few heavy users.

Users are dealt into groups, and every model is fitted again without each group in turn. All
of these fits come from one count of steps per group: leaving a group out is leaving its
counts out, so the touches are ordered once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchcredit.operators import markov

GROUPS = 20
_ALL = -1


def _fits(counts: DataFrame) -> F.Column:
    """Numbers of all fits: one without each group that has users, and the whole."""
    return F.array_append(counts.agg(F.collect_set("_group")).scalar(), F.lit(_ALL))


def _share(value: str) -> F.Column:
    total = F.sum(value).over(Window.partitionBy("fit"))
    return F.when(total != 0, F.col(value) / total).otherwise(0.0)


def attribution_confidence(sequenced: DataFrame, groups: int = GROUPS) -> DataFrame:
    """Per channel of converters' journeys: its shares, their gap, and the error of both.

    ``markov_share`` and ``last_click_share`` are parts of all credited revenue (exact Markov
    and last click) and ``gap`` is the first less the second. The errors are jackknife
    estimates over up to ``groups`` groups of users, by the remainder of ``user_id``; NULL if
    all users are in one group.
    """
    group = F.pmod("user_id", F.lit(groups)).cast("int").alias("_group")
    steps = markov.touch_steps()
    entries = F.transform(steps, lambda s: F.struct(s["src"].alias("src"), s["dst"].alias("dst"), F.lit(None).cast("double").alias("value")))
    clicked = F.struct(F.lit(None).cast("string").alias("src"), F.col("channel").alias("dst"), F.col("conversion_value").alias("value"))
    entries = F.when(F.col("conversion"), F.array_append(entries, clicked)).otherwise(entries)
    counts = markov.materialize(
        sequenced.select(group, F.inline(entries)).groupBy("_group", "src", "dst").agg(F.count("*").alias("n"), F.sum("value").alias("value"))
    )
    included = counts.withColumn("fit", F.explode(_fits(counts))).where(F.col("fit") != F.col("_group"))
    fitted = included.groupBy("fit", "src", "dst").agg(F.sum("n").alias("n"), F.sum("value").alias("value"))

    edges = fitted.where(F.col("src").isNotNull()).withColumn("p", F.col("n") / F.sum("n").over(Window.partitionBy("fit", "src")))
    chances = markov.materialize(markov.conversion_probability(markov.materialize(edges), markov.EXACT, graph="fit"))
    base = F.max(F.when(F.col("removed").isNull(), F.col("probability"))).over(Window.partitionBy("fit"))
    effects = chances.select("fit", "removed", F.when(base > 0, 1 - F.col("probability") / base).otherwise(0.0).alias("effect"))
    effects = effects.where(F.col("removed").isNotNull()).select("fit", F.col("removed").alias("channel"), _share("effect").alias("markov_share"))

    clicks = fitted.where(F.col("src").isNull()).select("fit", F.col("dst").alias("channel"), "value")
    clicks = clicks.select("fit", "channel", _share("value").alias("last_click_share"))
    revenue = fitted.where(F.col("src").isNull()).groupBy("fit").agg(F.sum("value").alias("revenue"))

    # Every channel has a value in every fit: 0 where the users left have never touched it.
    grid = effects.where(F.col("fit") == _ALL).select("channel", F.explode(_fits(counts)).alias("fit"))
    values = grid.join(effects, ["fit", "channel"], "left").join(clicks, ["fit", "channel"], "left").join(revenue, "fit", "left")
    earned = F.when(F.col("revenue") != 0, F.coalesce("markov_share", F.lit(0.0))).otherwise(0.0)
    values = values.select("fit", "channel", earned.alias("markov"), F.coalesce("last_click_share", F.lit(0.0)).alias("clicked"))
    values = values.withColumn("gap", F.col("markov") - F.col("clicked"))

    whole = F.col("fit") == _ALL

    def error(value: str) -> F.Column:
        left_out = F.when(~whole, F.col(value))
        return F.when(F.count(left_out) > 1, F.sqrt((F.count(left_out) - 1) * F.var_pop(left_out)))

    return values.groupBy("channel").agg(
        F.max(F.when(whole, F.col("markov"))).alias("markov_share"), F.max(F.when(whole, F.col("clicked"))).alias("last_click_share"),
        F.max(F.when(whole, F.col("gap"))).alias("gap"), error("markov").alias("markov_error"), error("gap").alias("gap_error"),
    )
