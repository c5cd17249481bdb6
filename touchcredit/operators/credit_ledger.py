"""A ledger of credit: each conversion's revenue split over the touches that led to it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchcredit.functions import DIRECT_CHANNEL, is_conversion, money_value, standard_campaign, standard_channel
from touchcredit.operators.cleaning import known_touches
from touchcredit.operators.ordering import DEFAULT_SPLIT, HotUserSplit, sequence_touches

_COLUMNS = ["event_id", "user_id", "event_time", "source", "medium", "campaign", "interaction", "conversion_value"]
_TURN = dt.datetime(2000, 1, 1)


def touches_with_conversion(touchpoints: DataFrame, split: HotUserSplit = DEFAULT_SPLIT) -> DataFrame:
    """Touches up to a user's last conversion, with ``conversion_id`` of the next one.

    A conversion belongs to itself. Ordering already finds the latest touch of a kind before
    each touch, however many touches a user has; with time turned round, that is the next.
    """
    touches = known_touches(touchpoints, _COLUMNS)
    turn = F.lit(_TURN.isoformat(sep=" ")).cast("timestamp_ntz")
    turned = touches.select(
        (-F.col("event_id")).alias("event_id"), "user_id", (turn - (F.col("event_time") - turn)).alias("event_time"),
        F.col("event_time").alias("_time"), standard_channel("source").alias("_channel"), "medium",
        standard_campaign("campaign").alias("campaign_name"), is_conversion("interaction").alias("_conversion"),
        money_value("conversion_value").alias("_value"),
    )
    marker = F.when(F.col("_conversion"), (-F.col("event_id")).cast("string")).otherwise(F.lit(DIRECT_CHANNEL))
    ordered = sequence_touches(turned, channel=marker, conversion="_conversion", value="_value", split=split)
    return ordered.where(F.col("last_non_direct").isNotNull()).select(
        (-F.col("event_id")).alias("event_id"), F.col("last_non_direct").cast("bigint").alias("conversion_id"), "user_id",
        F.col("_time").alias("event_time"), F.col("_channel").alias("channel"), "medium", "campaign_name",
        F.when(F.col("_conversion"), F.col("_value")).alias("value"),
    )


def credit_ledger(touchpoints: DataFrame, effects: DataFrame, split: HotUserSplit = DEFAULT_SPLIT) -> DataFrame:
    """One row per touch that led to a conversion, with its ``credit``.

    ``effects`` are the channels' removal effects (``channel, effect``). A conversion's value is
    shared among its touches in proportion to the effects of their channels, so that credits
    add up to it; a channel touched twice counts twice. Should none of them have an effect,
    the touches share alike.
    """
    touches = touches_with_conversion(touchpoints, split).join(effects, "channel", "left")
    totals = touches.groupBy("conversion_id").agg(
        F.sum("effect").alias("_effects"), F.count(F.lit(1)).alias("_touches"), F.max("value").alias("_value")
    )
    weight = F.when(F.col("_effects") > 0, F.coalesce("effect", F.lit(0.0)) / F.col("_effects")).otherwise(1 / F.col("_touches"))
    return touches.join(totals, "conversion_id").select(
        "event_id", "conversion_id", "user_id", "event_time", "channel", "medium", "campaign_name",
        (F.col("_value") * weight).alias("credit"),
    )
