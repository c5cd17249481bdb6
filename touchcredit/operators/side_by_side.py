"""Every attribution model from one pass over the ordered journeys.

Ordering the touches costs far more than any model does. Here each touch hands out what it
means to each model: credit under the rules, steps for the Markov graph. One aggregate adds
all of that up, so however many models are compared, the log is ordered once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchcredit.operators import markov
from touchcredit.operators.heuristics import position_weight

LAST_CLICK = "last_click"
LAST_NON_DIRECT = "last_non_direct"
POSITION_BASED = "position_based"
_STEP = "step"


def _entry(model: str, src: Column, dst: Column, value: Column, step: Column) -> Column:
    return F.struct(
        F.lit(model).alias("model"), src.alias("src"), dst.alias("dst"), value.alias("value"), step.alias("step")
    )


def _rule_entries() -> Column:
    """What a touch credits under each rule; NULL where it credits nothing."""
    conversion, channel, value = F.col("conversion"), F.col("channel"), F.col("conversion_value")
    share = position_weight(F.col("seq"), F.col("user_touches")) * F.col("user_max_value")
    rules = [
        (LAST_CLICK, conversion, channel, value),
        (LAST_NON_DIRECT, conversion, F.coalesce("last_non_direct", "channel"), value),
        (POSITION_BASED, F.col("user_max_value") > 0, channel, share),
    ]
    no_src, no_step = F.lit(None).cast("string"), F.lit(None).cast("bigint")
    return F.array(*[F.when(applies, _entry(name, no_src, to, credit, no_step)) for name, applies, to, credit in rules])


def _add_up(sequenced: DataFrame, entries: Column) -> DataFrame:
    given = sequenced.select("user_id", F.inline(F.filter(entries, lambda e: e.isNotNull())))
    return given.groupBy("model", "src", "dst").agg(
        F.count(F.lit(1)).alias("n"), F.sum("value").alias("value"), F.min(markov.occurrence_key()).alias("_first")
    )


def _credited(totals: DataFrame) -> DataFrame:
    """(model, channel, value); position-based credit lists only channels that got some."""
    rules = totals.where((F.col("model") != _STEP) & ((F.col("model") != POSITION_BASED) | (F.col("value") > 0)))
    return rules.select("model", F.col("dst").alias("channel"), "value")


def rule_values(sequenced: DataFrame) -> DataFrame:
    """(model, channel, value) of the three rule-based models."""
    return _credited(_add_up(sequenced, _rule_entries()))


def all_values(sequenced: DataFrame) -> DataFrame:
    """(model, channel, value) of the rule-based and both Markov models."""
    steps = F.transform(
        markov.touch_steps(), lambda s: _entry(_STEP, s["src"], s["dst"], F.lit(0.0), s["step"])
    )
    totals = markov.materialize(_add_up(sequenced, F.concat(steps, _rule_entries())))
    revenue = totals.where(F.col("model") == LAST_CLICK).agg(F.coalesce(F.sum("value"), F.lit(0.0)).alias("revenue"))
    fit = markov.fit_counts(totals.where(F.col("model") == _STEP), revenue)
    values = _credited(totals)
    for method in (markov.ACYCLIC, markov.EXACT):
        fitted = fit.attribution(method)
        values = values.unionByName(fitted.select(F.lit(method).alias("model"), "channel", F.col("markov_value").alias("value")))
    return values


def by_channel(values: DataFrame, columns: dict[str, str]) -> DataFrame:
    """One row per channel, one column per model (``columns`` maps model to name); gaps are 0."""
    chosen = values.where(F.col("model").isin(*columns))
    return chosen.groupBy("channel").agg(
        *[
            F.coalesce(F.sum(F.when(F.col("model") == model, F.col("value"))), F.lit(0.0)).alias(name)
            for model, name in columns.items()
        ]
    )
