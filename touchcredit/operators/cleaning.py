"""Cleaning, validation and staging of the raw touchpoint and spend logs.

Re-delivered copies of a touch share their ``event_id`` and repeat the whole
row, so one row per event id is the same as one row per distinct row. That is
computed with ``distinct()`` over just the columns a step needs: a hash
aggregate with a partial (map-side) step, so even an event id copied millions
of times is collapsed before the shuffle and never lands whole in one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchcredit.functions import (
    CLICK_LABEL,
    CONVERSION_LABEL,
    standard_campaign,
    lower_source_column,
)

TOUCH_COLUMNS = [
    "event_id",
    "user_id",
    "event_time",
    "source",
    "medium",
    "campaign",
    "interaction",
    "conversion_value",
    "received_at",
]
STAGED_TOUCH_COLUMNS = [
    "event_id",
    "user_id",
    "event_time",
    "source",
    "medium",
    "campaign_name",
    "interaction",
    "conversion_value",
]
SPEND_COLUMNS = ["spend_date", "platform", "campaign_name", "cost", "account_id"]


def dedupe_touchpoints(touchpoints: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per distinct ``event_id``; every column and every NULL kept.

    ``columns`` narrows the output (``event_id`` must be among them), so the
    shuffle carries only what the caller reads.
    """
    return touchpoints.select(*(columns or TOUCH_COLUMNS)).distinct()


MODEL_SOURCE_COLUMNS = [
    "event_id",
    "user_id",
    "event_time",
    "source",
    "interaction",
    "conversion_value",
]


def known_touches(touchpoints: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Touches whose user and time are known, copies included; ordering removes those."""
    known = touchpoints.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
    return known.select(*(columns or MODEL_SOURCE_COLUMNS))


def modelled_touches(touchpoints: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Touches the journey models use: one per event id, user and time known.

    The NULL filter sits below the de-duplication, so it is pushed into the
    Parquet scan; copies are identical rows, so the order does not matter.
    """
    return known_touches(touchpoints, columns).distinct()


def clean_touchpoints(touchpoints: DataFrame) -> DataFrame:
    """Standardize source and campaign spelling row by row, dropping nothing.

    ``source`` is lower-cased (spaces kept) and ``campaign`` becomes
    ``campaign_name``: lower-cased with each ordinary space turned into '_'.
    """
    return touchpoints.select(
        "event_id",
        "user_id",
        "event_time",
        lower_source_column("source").alias("source"),
        "medium",
        standard_campaign("campaign").alias("campaign_name"),
        "interaction",
        "conversion_value",
    )


def stage_touchpoints(touchpoints: DataFrame) -> DataFrame:
    """The staged touchpoint layer: distinct touches with standard spelling."""
    return clean_touchpoints(dedupe_touchpoints(touchpoints, TOUCH_COLUMNS[:-1]))


@dataclass
class TouchValidation:
    """Outcome of checking the touchpoint log.

    ``valid`` holds one row per valid event id with the nine raw columns,
    ``quarantine`` one row per invalid event id with its ``reason``, and
    ``report`` one row counting input rows, distinct touches and the copies
    that were dropped.
    """

    valid: DataFrame
    quarantine: DataFrame
    report: DataFrame


def touch_rejection_reason() -> F.Column:
    """First failing rule of a touch, or NULL when the touch is valid."""
    return (
        F.when(F.col("user_id").isNull(), F.lit("null_user"))
        .when(F.col("event_time").isNull(), F.lit("null_time"))
        .when(
            ~F.coalesce(F.col("interaction").isin(CLICK_LABEL, CONVERSION_LABEL), F.lit(False)),
            F.lit("bad_interaction"),
        )
    )


def validate_touchpoints(touchpoints: DataFrame) -> TouchValidation:
    """Keep valid distinct touches and quarantine the rest with a reason.

    A touch is valid when ``user_id`` and ``event_time`` are set and
    ``interaction`` is exactly 'click' or 'conversion'. Every distinct event id
    lands in exactly one of the two outputs.
    """
    distinct = dedupe_touchpoints(touchpoints).withColumn("reason", touch_rejection_reason())
    valid = distinct.where(F.col("reason").isNull()).select(*TOUCH_COLUMNS)
    quarantine = distinct.where(F.col("reason").isNotNull()).select(*TOUCH_COLUMNS, "reason")
    report = touchpoints.agg(
        F.count(F.lit(1)).alias("input_rows"),
        F.count_distinct("event_id").alias("distinct_touches"),
    ).select(
        "input_rows",
        "distinct_touches",
        (F.col("input_rows") - F.col("distinct_touches")).alias("copies_dropped"),
    )
    return TouchValidation(valid=valid, quarantine=quarantine, report=report)


def clean_ad_spend(ad_spend: DataFrame) -> DataFrame:
    """Drop spend lines without a campaign and standardize campaign spelling.

    Copies stay; platform case, NULL and negative costs are kept.
    """
    return ad_spend.where(F.col("campaign_name").isNotNull()).select(
        "spend_date",
        "platform",
        standard_campaign("campaign_name").alias("campaign_name"),
        "cost",
        "account_id",
    )


def distinct_spend_lines(ad_spend: DataFrame) -> DataFrame:
    """Spend lines re-sent as exact copies count once."""
    return ad_spend.select(*SPEND_COLUMNS).distinct()


def stage_ad_spend(ad_spend: DataFrame) -> DataFrame:
    """The staged spend layer: distinct lines, cleaned as in ``clean_ad_spend``."""
    return clean_ad_spend(distinct_spend_lines(ad_spend))


@dataclass
class SpendValidation:
    valid: DataFrame
    quarantine: DataFrame


def validate_ad_spend(ad_spend: DataFrame) -> SpendValidation:
    """Keep usable spend lines once; quarantine those without campaign or cost.

    Negative costs (credits) and very large costs (real outliers) are valid.
    """
    reason = F.when(F.col("campaign_name").isNull(), F.lit("null_campaign")).when(
        F.col("cost").isNull(), F.lit("null_cost")
    )
    lines = distinct_spend_lines(ad_spend).withColumn("reason", reason)
    return SpendValidation(
        valid=lines.where(F.col("reason").isNull()).select(*SPEND_COLUMNS),
        quarantine=lines.where(F.col("reason").isNotNull()).select(*SPEND_COLUMNS, "reason"),
    )
