"""Volume reports over the touch log: per channel, per day, approximate reach.

All are grouped aggregates with a partial step before the shuffle. The
approximate ones use HyperLogLog++ and a quantile sketch, whose state per
group is a fixed few kilobytes however many rows the group holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchcredit.functions import is_conversion, money_value, standard_channel


def _touch_measures() -> list:
    conv = F.col("conversion")
    return [
        F.count(F.lit(1)).alias("touches"),
        F.count_distinct("user_id").alias("users"),
        F.count_if(conv).alias("conversions"),
        F.coalesce(F.sum(F.when(conv, F.col("conversion_value"))), F.lit(0.0)).alias("revenue"),
    ]


def channel_touch_stats(model_input: DataFrame) -> DataFrame:
    """(channel, touches, users, conversions, revenue, touch_share)."""
    per_channel = model_input.groupBy("channel").agg(*_touch_measures())
    total = per_channel.agg(F.sum("touches")).scalar()
    return per_channel.withColumn("touch_share", F.col("touches") / total)


def daily_channel_activity(model_input: DataFrame) -> DataFrame:
    """(day, channel, touches, users, conversions, revenue)."""
    return model_input.groupBy(
        F.to_date("event_time").alias("day"), "channel"
    ).agg(*_touch_measures())


def approx_channel_reach(touchpoints: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """(day, channel, touches, reach): exact touches, approximate distinct users.

    ``touches`` counts distinct event ids, so copies are dropped first (a
    narrow projection, combined on the map side); the sketch then holds one
    fixed-size HyperLogLog++ state per (day, channel) and task.
    """
    known = touchpoints.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
    touches = known.select(
        "event_id",
        "user_id",
        F.to_date("event_time").alias("day"),
        standard_channel("source").alias("channel"),
    ).distinct()
    return touches.groupBy("day", "channel").agg(
        F.count(F.lit(1)).alias("touches"),
        F.approx_count_distinct("user_id", relative_sd).alias("reach"),
    )


def approx_order_value_quantiles(model_input_with_raw: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """(channel, conversions, p50, p90, p99) over conversions with a real value.

    ``model_input_with_raw`` holds ``channel``, ``conversion`` and the raw
    ``raw_value`` (NULL and NaN are left out here rather than read as 0).
    """
    v = F.col("raw_value")
    conv = model_input_with_raw.where(F.col("conversion") & v.isNotNull() & ~F.isnan(v))
    q = F.percentile_approx(v, [0.5, 0.9, 0.99], accuracy)
    return (
        conv.groupBy("channel")
        .agg(F.count(F.lit(1)).alias("conversions"), q.alias("_q"))
        .select(
            "channel",
            "conversions",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
        )
    )


def conversion_model_input(touches: DataFrame) -> DataFrame:
    """Model input that also keeps the raw conversion value as ``raw_value``."""
    return touches.select(
        "event_id",
        "user_id",
        "event_time",
        standard_channel("source").alias("channel"),
        is_conversion("interaction").alias("conversion"),
        money_value("conversion_value").alias("conversion_value"),
        F.col("conversion_value").alias("raw_value"),
    )
