"""Acquisition cohorts: what the users won by a channel in a week are worth over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchcredit.operators.spend import cleaned_spend_lines


def monday_of(day: str) -> Column:
    """The Monday of a date's or time's calendar week."""
    return F.trunc(F.col(day).cast("date"), "week")


def acquisition_payback(model_input: DataFrame, ad_spend: DataFrame) -> DataFrame:
    """(cohort_week, channel, week, users, converters, revenue, spend).

    A user belongs to the channel and calendar week of the first touch. ``converters`` and
    ``revenue`` add up from the cohort's first week (0) to ``week``; ``spend`` is what the
    channel cost in the first week. Later weeks without a conversion have no row.

    Touches are first summed up per user and week, so the steps that look at a user's whole
    history see one row per week, however active the user is.
    """
    conversion = F.col("conversion")
    weekly = model_input.groupBy("user_id", monday_of("event_time").alias("_week")).agg(
        F.min(F.struct("event_time", "event_id", "channel")).alias("_first"),
        F.bool_or(conversion).alias("_converts"),
        F.sum(F.when(conversion, F.col("conversion_value")).otherwise(0.0)).alias("_revenue"),
    )
    user = Window.partitionBy("user_id")
    placed = weekly.select(
        F.min("_week").over(user).alias("cohort_week"),
        F.min("_first").over(user)["channel"].alias("channel"),
        "_week",
        "_converts",
        "_revenue",
        (F.col("_week") == F.min(F.when(F.col("_converts"), F.col("_week"))).over(user)).alias("_first_conversion"),
    )
    week = (F.date_diff("_week", "cohort_week") / 7).cast("bigint")
    cohorts = (
        placed.where(F.col("_converts") | (F.col("_week") == F.col("cohort_week")))
        .groupBy("cohort_week", "channel", week.alias("week"))
        .agg(
            F.count(F.lit(1)).alias("_users"),
            F.count_if("_first_conversion").alias("_converters"),
            F.sum("_revenue").alias("_revenue"),
        )
    )
    so_far = Window.partitionBy("cohort_week", "channel").orderBy("week").rowsBetween(Window.unboundedPreceding, 0)
    spend = (
        cleaned_spend_lines(ad_spend)
        .groupBy(monday_of("spend_date").alias("cohort_week"), F.lower("platform").alias("channel"))
        .agg(F.sum("cost").alias("spend"))
    )
    return (
        cohorts.select(
            "cohort_week",
            "channel",
            "week",
            F.first("_users").over(so_far).alias("users"),
            F.sum("_converters").over(so_far).alias("converters"),
            F.sum("_revenue").over(so_far).alias("revenue"),
        )
        .join(spend, ["cohort_week", "channel"], "left")
        .fillna(0.0, subset=["spend"])
    )
