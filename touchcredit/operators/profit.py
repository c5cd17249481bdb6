"""What each user cost in ad spend and what the user brought in."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchcredit.functions import CLICK_LABEL, is_conversion, money_value, standard_channel
from touchcredit.operators.cleaning import MODEL_SOURCE_COLUMNS, distinct_spend_lines


def customer_profit(touchpoints: DataFrame, ad_spend: DataFrame) -> DataFrame:
    """(user_id, clicks, conversions, cost, revenue, profit) per user with a touch.

    A day's spend on a channel is shared equally among that day's clicks on it. The row
    without a ``user_id`` is always there: it holds anonymous touches and the spend of days on
    which nobody clicked, so that ``cost`` adds up to all spend.
    """
    touches = touchpoints.where(F.col("event_time").isNotNull()).select(*MODEL_SOURCE_COLUMNS).distinct()
    conversion = is_conversion("interaction")
    # Per user, day and channel first: later steps are far smaller than the log.
    daily = touches.groupBy("user_id", F.to_date("event_time").alias("day"), standard_channel("source").alias("channel")).agg(
        F.count_if(F.col("interaction") == CLICK_LABEL).alias("clicks"), F.count_if(conversion).alias("conversions"),
        F.sum(F.when(conversion, money_value("conversion_value")).otherwise(0.0)).alias("revenue"),
    )
    clicked = daily.groupBy("day", "channel").agg(F.sum("clicks").alias("all_clicks"))
    spent = distinct_spend_lines(ad_spend).where(F.col("campaign_name").isNotNull())
    spent = spent.groupBy(F.col("spend_date").alias("day"), F.lower("platform").alias("channel")).agg(F.sum(money_value("cost")).alias("spend"))
    spent = spent.join(clicked, ["day", "channel"], "left")
    has_clicks = F.coalesce(F.col("all_clicks") > 0, F.lit(False))

    per_click = spent.where(has_clicks).select("day", "channel", (F.col("spend") / F.col("all_clicks")).alias("click_cost"))
    costs = daily.join(per_click, ["day", "channel"], "left").select(
        "user_id", "clicks", "conversions", (F.col("clicks") * F.coalesce("click_cost", F.lit(0.0))).alias("cost"), "revenue"
    )
    nobody = spent.where(~has_clicks).agg(F.coalesce(F.sum("spend"), F.lit(0.0)).alias("cost")).select(
        F.lit(None).cast("bigint").alias("user_id"), F.lit(0).cast("bigint").alias("clicks"), F.lit(0).cast("bigint").alias("conversions"),
        "cost", F.lit(0.0).alias("revenue"),
    )
    sums = [F.sum(c).alias(c) for c in ("clicks", "conversions", "cost", "revenue")]
    return costs.unionByName(nobody).groupBy("user_id").agg(*sums).withColumn("profit", F.col("revenue") - F.col("cost"))
