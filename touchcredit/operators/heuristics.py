"""Rule-based attribution: last click, last non-direct click, position-based.

All three read sequenced journeys (see ``operators.ordering``) or plain model
input, and finish with a per-channel aggregate whose partial step runs before
the shuffle, so a channel holding most of the revenue is no hot spot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Position-based weights: first touch, last touch, and all middle touches together.
FIRST_TOUCH_WEIGHT = 0.4
LAST_TOUCH_WEIGHT = 0.4
MIDDLE_TOUCHES_WEIGHT = 0.2


def share_of_total(df: DataFrame, value: str, share: str) -> DataFrame:
    """Add ``share`` = value / total over all rows; NULL when the total is 0.

    The total is a scalar subquery, so the per-channel table is never
    gathered into one window partition.
    """
    total = df.agg(F.sum(value)).scalar()
    return df.withColumn(share, F.try_divide(F.col(value), F.nullif(total, F.lit(0.0))))


def last_click_values(model_input: DataFrame) -> DataFrame:
    """Revenue per channel of the conversion touch itself: (channel, last_click_value).

    Every channel with a conversion appears, even one worth 0.
    """
    return (
        model_input.where(F.col("conversion"))
        .groupBy("channel")
        .agg(F.sum("conversion_value").alias("last_click_value"))
    )


def last_click_attribution(model_input: DataFrame) -> DataFrame:
    """(channel, last_click_value, last_click_pct); pct is a fraction of the total."""
    return share_of_total(last_click_values(model_input), "last_click_value", "last_click_pct")


def last_non_direct_attribution(sequenced: DataFrame) -> DataFrame:
    """Credit each conversion to the latest non-'direct' channel up to it.

    ``last_non_direct`` comes from the ordered journey (inclusive of the
    conversion touch); without one the conversion keeps its own channel.
    """
    credited = F.coalesce(F.col("last_non_direct"), F.col("channel"))
    return (
        sequenced.where(F.col("conversion"))
        .groupBy(credited.alias("channel"))
        .agg(F.sum("conversion_value").alias("value"))
    )


def position_weight(position: Column, touches: Column) -> Column:
    """40/20/40 weight: one touch takes all, two split evenly, else ends 40% each
    and every middle touch 20% / (n - 2)."""
    return (
        F.when(touches == 1, F.lit(1.0))
        .when(touches == 2, F.lit(0.5))
        .when(position == 1, F.lit(FIRST_TOUCH_WEIGHT))
        .when(position == touches, F.lit(LAST_TOUCH_WEIGHT))
        .otherwise(F.lit(MIDDLE_TOUCHES_WEIGHT) / (touches - 2))
    )


def position_touch_credit(sequenced: DataFrame) -> DataFrame:
    """Per touch of valued journeys (largest value > 0): position, weight, credit."""
    weight = position_weight(F.col("seq"), F.col("user_touches"))
    return (
        sequenced.where(F.col("user_max_value") > 0)
        .withColumn("weight", weight)
        .select(
            "event_id",
            "user_id",
            "channel",
            F.col("seq").alias("position"),
            F.col("user_touches").alias("touches"),
            "weight",
            (F.col("weight") * F.col("user_max_value")).alias("credit"),
        )
    )


def position_based_values(sequenced: DataFrame) -> DataFrame:
    """(channel, multi_touch_value) for channels with positive total credit."""
    return (
        position_touch_credit(sequenced)
        .groupBy("channel")
        .agg(F.sum("credit").alias("multi_touch_value"))
        .where(F.col("multi_touch_value") > 0)
    )


def position_based_attribution(sequenced: DataFrame) -> DataFrame:
    """(channel, multi_touch_value, multi_touch_pct)."""
    return share_of_total(position_based_values(sequenced), "multi_touch_value", "multi_touch_pct")
