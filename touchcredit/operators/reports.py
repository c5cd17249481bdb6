"""Comparison tables: models side by side, lift, status, long form, display text.

These read per-channel results (one row per channel), so they are small; the
joins between them are full outer joins on ``channel`` with gaps read as 0.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Model labels used by the Markov against last-click chart.
MARKOV_LABEL = "Markov Value"
LAST_CLICK_LABEL = "Last Click Value"
# Model labels used by the position-based against last-click chart.
POSITION_LAST_CLICK_LABEL = "Last Click (Biased)"
POSITION_MULTI_TOUCH_LABEL = "Multi-Touch (True Value)"

UNDERVALUED = "Undervalued"
OVERVALUED = "Overvalued"


def outer_on_channel(tables: list[DataFrame]) -> DataFrame:
    """Full outer join on ``channel``; every missing number becomes 0."""
    joined = reduce(lambda a, b: a.join(b, "channel", "full_outer"), tables)
    numeric = [f.name for f in joined.schema.fields if f.name != "channel"]
    return joined.fillna(0.0, subset=numeric)


def markov_vs_last_click(markov: DataFrame, last_click: DataFrame) -> DataFrame:
    """(channel, markov_value, last_click_value), one row per channel in either."""
    return outer_on_channel(
        [markov.select("channel", "markov_value"), last_click.select("channel", "last_click_value")]
    )


def position_vs_last_click(last_click: DataFrame, position: DataFrame) -> DataFrame:
    """(channel, last_click_value, last_click_pct, multi_touch_value, multi_touch_pct).

    A channel that one model lacks has 0 there; shares that are NULL, for want of any
    revenue, stay NULL.
    """
    joined = last_click.withColumn("_clicked", F.lit(True)).join(
        position.withColumn("_positioned", F.lit(True)), "channel", "full_outer"
    )

    def present(name: str, side: str) -> F.Column:
        return F.when(F.col(side).isNull(), F.lit(0.0)).otherwise(F.col(name)).alias(name)

    return joined.select(
        "channel",
        present("last_click_value", "_clicked"),
        present("last_click_pct", "_clicked"),
        present("multi_touch_value", "_positioned"),
        present("multi_touch_pct", "_positioned"),
    )


def channel_lift(comparison: DataFrame) -> DataFrame:
    """Add ``lift`` = (markov - last click) / last click * 100; NULL when last click is 0."""
    lc = F.col("last_click_value")
    lift = F.try_divide(F.col("markov_value") - lc, F.nullif(lc, F.lit(0.0))) * F.lit(100.0)
    return comparison.withColumn("lift", lift)


def channel_status(with_lift: DataFrame) -> DataFrame:
    """Add ``status``: Undervalued when lift > 0, or lift is NULL and Markov > 0."""
    under = F.coalesce(F.col("lift"), F.col("markov_value")) > 0
    return with_lift.withColumn(
        "status", F.when(under, F.lit(UNDERVALUED)).otherwise(F.lit(OVERVALUED))
    )


def comparison_long(comparison: DataFrame) -> DataFrame:
    """(channel, model, revenue): two rows per channel, ready for charting."""
    return comparison.select(
        "channel",
        F.col("markov_value").alias(MARKOV_LABEL),
        F.col("last_click_value").alias(LAST_CLICK_LABEL),
    ).unpivot("channel", [MARKOV_LABEL, LAST_CLICK_LABEL], "model", "revenue")


def position_comparison_long(comparison: DataFrame) -> DataFrame:
    """Position-based against last click in long form with the report's labels."""
    return comparison.select(
        "channel",
        F.col("last_click_value").alias(POSITION_LAST_CLICK_LABEL),
        F.col("multi_touch_value").alias(POSITION_MULTI_TOUCH_LABEL),
    ).unpivot(
        "channel", [POSITION_LAST_CLICK_LABEL, POSITION_MULTI_TOUCH_LABEL], "model", "revenue"
    )


def money_text(value: str) -> F.Column:
    """'$' and the value with two decimals and thousands separators: $1,234.50."""
    return F.concat(F.lit("$"), F.format_number(F.round(F.col(value), 2) + F.lit(0.0), 2))


def formatted_breakdown(with_lift: DataFrame) -> DataFrame:
    """Display text: money columns and lift with one decimal and a percent sign."""
    lift_text = F.when(
        F.col("lift").isNotNull(), F.format_string("%.1f%%", F.round(F.col("lift"), 1) + F.lit(0.0))
    )
    return with_lift.select(
        "channel",
        money_text("markov_value").alias("markov_text"),
        money_text("last_click_value").alias("last_click_text"),
        lift_text.alias("lift_text"),
    )


def attribution_summary(comparison: DataFrame) -> DataFrame:
    """One row: total Markov-attributed revenue and number of channels."""
    return comparison.agg(
        F.coalesce(F.sum("markov_value"), F.lit(0.0)).alias("total_attributed_revenue"),
        F.count(F.lit(1)).alias("channels"),
    )


def attribution_share(values: DataFrame) -> DataFrame:
    """Add ``share`` to (model, channel, value): the fraction of the model's total.

    The share is NULL when the total is 0. There is one row per model and channel.
    """
    total = F.sum("value").over(Window.partitionBy("model"))
    return values.withColumn("share", F.try_divide(F.col("value"), F.nullif(total, F.lit(0.0))))


def return_on_ad_spend(spend: DataFrame, comparison: DataFrame) -> DataFrame:
    """(channel, spend, last_click_value, markov_value, *_roas); ROAS is NULL
    when spend <= 0."""
    joined = outer_on_channel(
        [spend.select("channel", "spend"), comparison.select("channel", "last_click_value", "markov_value")]
    )
    positive = F.col("spend") > 0
    return joined.select(
        "channel",
        "spend",
        "last_click_value",
        "markov_value",
        F.when(positive, F.col("last_click_value") / F.col("spend")).alias("last_click_roas"),
        F.when(positive, F.col("markov_value") / F.col("spend")).alias("markov_roas"),
    )
