"""Journeys: model input, the converters' mart, paths and per-user outcomes.

A journey is one user's touches in order (``event_time``, then ``event_id``).
The mart is the full history of every user who converted at least once,
touches after the conversion included. Where touches are ordered, that pass
also tells who converted; elsewhere a semi join with the converting users does.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchcredit.functions import is_conversion, money_value, standard_channel, whole_minutes
from touchcredit.operators.cleaning import known_touches, modelled_touches
from touchcredit.operators.ordering import (
    DEFAULT_SPLIT,
    HotUserSplit,
    part_starts,
    sequence_touches,
    spread,
    user_channel_paths,
)

MODEL_INPUT_COLUMNS = [
    "event_id",
    "user_id",
    "event_time",
    "channel",
    "conversion",
    "conversion_value",
]

# Channels the dashboard starts with, as standardized channel names.
DEFAULT_REPORT_CHANNELS = ("facebook", "google ads", "tiktok", "direct")
DEFAULT_FILTER_CHANNELS = ("facebook", "google ads", "direct")
DEFAULT_START = dt.datetime(2026, 4, 1)
DEFAULT_END = dt.datetime(2026, 5, 1)


def to_model_input(touches: DataFrame) -> DataFrame:
    """Channel, exact conversion flag and a numeric value for every touch.

    ``channel`` is the lower-cased source with NULL as '(unknown)';
    ``conversion`` is true only for interaction exactly 'conversion';
    ``conversion_value`` has NULL and NaN turned into 0 on every row.
    """
    return touches.select(
        "event_id",
        "user_id",
        "event_time",
        standard_channel("source").alias("channel"),
        is_conversion("interaction").alias("conversion"),
        money_value("conversion_value").alias("conversion_value"),
    )


def all_model_input(touchpoints: DataFrame) -> DataFrame:
    """Model input over every user, converters and non-converters."""
    return to_model_input(modelled_touches(touchpoints))


def sequenced_journeys(
    touchpoints: DataFrame, split: HotUserSplit = DEFAULT_SPLIT, gap_minutes: int = 30
) -> DataFrame:
    """Every modelled touch with its position, neighbours and user outcome."""
    return sequence_touches(to_model_input(known_touches(touchpoints)), gap_minutes=gap_minutes, split=split)


def mart_journeys(touchpoints: DataFrame, split: HotUserSplit = DEFAULT_SPLIT) -> DataFrame:
    """Sequenced touches of users with at least one conversion."""
    return sequenced_journeys(touchpoints, split).where(F.col("user_converted"))


def prepare_model_input(touchpoints: DataFrame) -> DataFrame:
    """Mart touches as model input (channel, conversion flag, value), in no order."""
    return to_model_input(_of_converters(known_touches(touchpoints), touchpoints)).select(*MODEL_INPUT_COLUMNS)


def conversion_events(model_input: DataFrame) -> DataFrame:
    """Conversion touches only, matched exactly and case-sensitively."""
    return model_input.where(F.col("conversion")).select(
        "event_id", "user_id", "event_time", "channel", "conversion_value"
    )


def filter_channels(model_input: DataFrame, channels: Iterable[str] = DEFAULT_FILTER_CHANNELS) -> DataFrame:
    """Rows of the chosen channels, compared exactly; an empty set keeps nothing.

    Applied before journeys are built, so the neighbours of a removed row
    become adjacent.
    """
    chosen = list(channels)
    if not chosen:
        return model_input.where(F.lit(False))
    return model_input.where(F.col("channel").isin(chosen))


def filter_dates(
    model_input: DataFrame, start: dt.datetime = DEFAULT_START, end: dt.datetime = DEFAULT_END
) -> DataFrame:
    """Rows with ``start <= event_time < end``."""
    # As text, the bounds reach Spark without passing through any time zone.
    first, last = (F.lit(t.isoformat(sep=" ")).cast("timestamp_ntz") for t in (start, end))
    return model_input.where((F.col("event_time") >= first) & (F.col("event_time") < last))


def valued_journeys(touchpoints: DataFrame, split: HotUserSplit = DEFAULT_SPLIT) -> DataFrame:
    """Mart rows of users whose largest value on any row is positive."""
    return (
        mart_journeys(touchpoints, split)
        .where(F.col("user_max_value") > 0)
        .select(
            "event_id",
            "user_id",
            "channel",
            "conversion",
            "conversion_value",
            F.col("user_max_value").alias("max_value"),
        )
    )


def distinct_channels(model_input: DataFrame) -> DataFrame:
    return model_input.select("channel").distinct()


def all_user_paths(touchpoints: DataFrame, split: HotUserSplit = DEFAULT_SPLIT) -> DataFrame:
    """Per user: ``path`` of channels in order, ``converted``, ``max_value``."""
    return user_channel_paths(to_model_input(known_touches(touchpoints)), split=split)


def user_paths(touchpoints: DataFrame, split: HotUserSplit = DEFAULT_SPLIT) -> DataFrame:
    """Each converting user's channels in order, conversion touches included."""
    return (
        all_user_paths(touchpoints, split)
        .where(F.col("converted"))
        .select("user_id", "path", F.size("path").cast("bigint").alias("touches"))
    )


def user_outcomes(model_input: DataFrame) -> DataFrame:
    """Per user: converted, number of conversions, their revenue, largest value."""
    conv = F.col("conversion")
    return model_input.groupBy("user_id").agg(
        F.bool_or(conv).alias("converted"),
        F.count_if(conv).alias("conversions"),
        F.coalesce(F.sum(F.when(conv, F.col("conversion_value"))), F.lit(0.0)).alias("revenue"),
        F.max("conversion_value").alias("max_value"),
    )


def paths_with_outcome(touchpoints: DataFrame, split: HotUserSplit = DEFAULT_SPLIT) -> DataFrame:
    """Every user's path with their own outcome and largest value."""
    return all_user_paths(touchpoints, split).select("user_id", "path", "converted", "max_value")


# Two 64-bit hashes and the length tell paths apart, so no array is ever compared or sorted.
_PATH_KEY = ["_hash", "_hash2", "_length"]


def _distinct_paths(paths: DataFrame, *totals: F.Column) -> DataFrame:
    """``path`` and ``totals`` per distinct path; a group's array is taken from one user."""
    keyed = paths.withColumns(
        {"_hash": F.xxhash64("path"), "_hash2": F.xxhash64(F.lit(1), "path"), "_length": F.size("path")}
    )
    return keyed.groupBy(*_PATH_KEY).agg(F.min_by("path", "user_id").alias("path"), *totals).drop(*_PATH_KEY)


def shared_path_outcome(paths: DataFrame) -> DataFrame:
    """Each distinct path labelled with the outcome of its lowest-id user.

    Partial aggregation collapses a popular path on the map side, so no path
    group is gathered whole.
    """
    return _distinct_paths(
        paths,
        F.count(F.lit(1)).alias("users"),
        F.min("user_id").alias("first_user_id"),
        F.min_by("converted", "user_id").alias("converted"),
    )


def path_frequency(paths: DataFrame) -> DataFrame:
    """Users and converters per distinct path, with the conversion rate."""
    counted = _distinct_paths(paths, F.count(F.lit(1)).alias("users"), F.count_if("converted").alias("converters"))
    return counted.withColumn("conversion_rate", F.col("converters") / F.col("users"))


def top_conversion_paths(paths: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` paths followed by the most converting users.

    Ties go to the smaller path, compared element by element (a prefix
    first). A top-k sort, so only ``top`` rows per task reach the final step.
    """
    ranked = (
        _distinct_paths(paths.where(F.col("converted")), F.count(F.lit(1)).alias("users"))
        .orderBy(F.col("users").desc(), F.col("path").asc())
        .limit(top)
    )
    return ranked.select(
        F.row_number().over(_rank_window()).cast("int").alias("rank"), "path", "users"
    )


def _rank_window() -> Window:
    return Window.orderBy(F.col("users").desc(), F.col("path").asc())


def total_revenue(model_input: DataFrame) -> DataFrame:
    """One row: the sum of conversion values, 0 when there is none."""
    return model_input.where(F.col("conversion")).agg(
        F.coalesce(F.sum("conversion_value"), F.lit(0.0)).alias("revenue")
    )


def converting_users(touchpoints: DataFrame) -> DataFrame:
    """Distinct users with at least one conversion (exact label, time known)."""
    return (
        touchpoints.where(
            F.col("user_id").isNotNull()
            & F.col("event_time").isNotNull()
            & is_conversion("interaction")
        )
        .select("user_id")
        .distinct()
    )


def converter_history(touchpoints: DataFrame) -> DataFrame:
    """Every touch of every user who ever converted, after the conversion too."""
    return _of_converters(known_touches(touchpoints, ["event_id", "user_id"]), touchpoints)


def _of_converters(touches: DataFrame, touchpoints: DataFrame, split: HotUserSplit = DEFAULT_SPLIT) -> DataFrame:
    """Those of the known ``touches`` whose users converted in ``touchpoints``, without copies.

    A very active user's touches are dealt to many tasks, each with its own copy of the user.
    """
    rows = touchpoints.count()
    known = known_touches(touchpoints, ["event_id", "user_id", "event_time"])
    active = F.broadcast(part_starts(known, split).select("user_id", F.size("_starts").alias("_more")))
    more = F.coalesce("_more", F.lit(0))
    part = F.pmod(F.xxhash64("event_id"), more + 1).cast("int")
    dealt = touches.join(active, "user_id", "left").select(*touches.columns, part.alias("_part"))
    parts = F.explode(F.sequence(F.lit(0), more)).alias("_part")
    converters = converting_users(touchpoints).join(active, "user_id", "left").select("user_id", parts)
    key = ["user_id", "_part"]
    distinct = spread(dealt, rows, *key).distinct()
    return distinct.join(spread(converters, rows, *key), key, "left_semi").select(*touches.columns)


def ordered_journeys(touchpoints: DataFrame, split: HotUserSplit = DEFAULT_SPLIT) -> DataFrame:
    """Converters' touches numbered 1..n in their user's order."""
    return mart_journeys(touchpoints, split).select("event_id", "user_id", "event_time", "seq")


def conversion_lag(touchpoints: DataFrame, split: HotUserSplit = DEFAULT_SPLIT) -> DataFrame:
    """Per converting user: first touch, first conversion, minutes and touches between.

    Touches are ordered by time first, so the first conversion has both the
    smallest time and the smallest position among conversions: two plain
    minimums, which keep this a hash aggregate.
    """
    conv = F.col("conversion")
    per_user = mart_journeys(touchpoints, split).groupBy("user_id").agg(
        F.min("event_time").alias("first_touch_time"),
        F.min(F.when(conv, F.col("event_time"))).alias("first_conversion_time"),
        F.min(F.when(conv, F.col("seq"))).alias("_first_seq"),
    )
    return per_user.select(
        "user_id",
        "first_touch_time",
        "first_conversion_time",
        whole_minutes("first_touch_time", "first_conversion_time").alias(
            "lag_minutes"
        ),
        (F.col("_first_seq") - F.lit(1)).cast("bigint").alias("touches_before"),
    )
