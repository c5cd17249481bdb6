"""Sessions: a new session starts after more than 30 whole minutes of quiet.

The gap is measured in whole minutes with fractions dropped, so 30 min 59 s
continues a session and 31 min 0 s opens one. Session ids are
``<user_id>-<n>``, numbering each user's sessions from 1.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchcredit.functions import is_conversion, money_value, standard_channel
from touchcredit.operators.cleaning import TOUCH_COLUMNS, clean_touchpoints, known_touches
from touchcredit.operators.ordering import DEFAULT_SPLIT, HotUserSplit, sequence_touches

SESSION_LAYER_COLUMNS = [
    "session_id",
    "event_id",
    "user_id",
    "event_time",
    "source",
    "medium",
    "campaign_name",
    "interaction",
    "conversion_value",
]


def session_id(user_id: str = "user_id", seq: str = "session_seq") -> F.Column:
    return F.concat(F.col(user_id).cast("string"), F.lit("-"), F.col(seq).cast("string"))


ORDER_COLUMNS = ["event_id", "user_id", "event_time"]
OUTCOME_COLUMNS = ORDER_COLUMNS + ["source", "interaction", "conversion_value"]
STAGED_COLUMNS = TOUCH_COLUMNS[:-1]


def sequenced_touches(
    touchpoints: DataFrame,
    gap_minutes: int = 30,
    split: HotUserSplit = DEFAULT_SPLIT,
    columns: list[str] = STAGED_COLUMNS,
) -> DataFrame:
    """Touches of known users annotated by ``sequence_touches``.

    ``columns`` are the raw columns carried through de-duplication; a
    ``distinct`` cannot be pruned afterwards, so callers name only what they
    read. Without ``source`` and ``interaction`` the channel and conversion
    annotations are not available.
    """
    touches = known_touches(touchpoints, columns)
    has_outcome = "source" in columns and "interaction" in columns
    return sequence_touches(
        touches,
        channel=standard_channel("source") if has_outcome else F.lit(None).cast("string"),
        conversion=is_conversion("interaction") if has_outcome else F.lit(False),
        value=money_value("conversion_value") if has_outcome else F.lit(0.0),
        gap_minutes=gap_minutes,
        split=split,
    )


def touch_gaps(touchpoints: DataFrame, split: HotUserSplit = DEFAULT_SPLIT) -> DataFrame:
    return sequenced_touches(touchpoints, split=split, columns=ORDER_COLUMNS).select(
        "event_id", "user_id", "event_time", "previous_event_time", "minutes_since_last_click"
    )


def session_starts(
    touchpoints: DataFrame, gap_minutes: int = 30, split: HotUserSplit = DEFAULT_SPLIT
) -> DataFrame:
    return sequenced_touches(touchpoints, gap_minutes, split, ORDER_COLUMNS).select(
        "event_id", "user_id", "minutes_since_last_click", "is_new_session"
    )


def sessionize(
    touchpoints: DataFrame, gap_minutes: int = 30, split: HotUserSplit = DEFAULT_SPLIT
) -> DataFrame:
    return sequenced_touches(touchpoints, gap_minutes, split, ORDER_COLUMNS).select(
        "event_id", "user_id", "session_seq", session_id().alias("session_id")
    )


# What ordering finds out about a touch and the attribution models read. Stored behind the
# columns of the sessions layer and the mart, it spares them ordering the touches again.
JOURNEY_COLUMNS = ["seq", "user_touches", "previous_channel", "user_converted", "user_max_value", "last_non_direct"]


def ordered_sessions(staged: DataFrame, gap_minutes: int = 30, split: HotUserSplit = DEFAULT_SPLIT) -> DataFrame:
    """Staged touches of known users with their session id and journey columns.

    ``staged`` has standard spelling; copies of a touch may still be there.
    """
    known = staged.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
    ordered = sequence_touches(
        known,
        channel=standard_channel("source"),
        conversion=is_conversion("interaction"),
        value=money_value("conversion_value"),
        gap_minutes=gap_minutes,
        split=split,
    )
    return ordered.withColumn("session_id", session_id()).select(*SESSION_LAYER_COLUMNS, *JOURNEY_COLUMNS)


def attribution_mart(
    touchpoints: DataFrame, gap_minutes: int = 30, split: HotUserSplit = DEFAULT_SPLIT
) -> DataFrame:
    """The sessionized, staged history of every converting user."""
    ordered = ordered_sessions(clean_touchpoints(touchpoints), gap_minutes, split)
    return ordered.where(F.col("user_converted")).select(*SESSION_LAYER_COLUMNS)


def session_summary(
    touchpoints: DataFrame, gap_minutes: int = 30, split: HotUserSplit = DEFAULT_SPLIT
) -> DataFrame:
    """One row per session: span, size, conversions, revenue, first and last channel.

    A partial aggregate per session, so even one session holding a large
    share of the rows is combined on the map side.
    """
    s = sequenced_touches(touchpoints, gap_minutes, split, OUTCOME_COLUMNS).withColumns(
        {
            "_channel": standard_channel("source"),
            "_conv": is_conversion("interaction"),
            "_value": money_value("conversion_value"),
        }
    )
    order = F.struct("event_time", "event_id")
    return s.groupBy("user_id", "session_seq").agg(
        F.min("event_time").alias("session_start"),
        F.max("event_time").alias("session_end"),
        F.count(F.lit(1)).alias("touches"),
        F.count_if("_conv").alias("conversions"),
        F.coalesce(F.sum(F.when(F.col("_conv"), F.col("_value"))), F.lit(0.0)).alias("revenue"),
        F.min_by("_channel", order).alias("first_channel"),
        F.max_by("_channel", order).alias("last_channel"),
    ).select(
        session_id().alias("session_id"),
        "user_id",
        "session_start",
        "session_end",
        "touches",
        "conversions",
        "revenue",
        "first_channel",
        "last_channel",
    )


def session_channel_paths(
    touchpoints: DataFrame, gap_minutes: int = 30, split: HotUserSplit = DEFAULT_SPLIT
) -> DataFrame:
    """One row per session: its channels in order, whether it converted, its revenue."""
    sequenced = sequenced_touches(touchpoints, gap_minutes, split, OUTCOME_COLUMNS)
    conversion = is_conversion("interaction")
    steps = F.sort_array(F.collect_list(F.struct("seq", standard_channel("source").alias("channel"))))
    return sequenced.groupBy("user_id", "session_seq").agg(
        steps.alias("_steps"),
        F.count(F.lit(1)).alias("touches"),
        F.bool_or(conversion).alias("converted"),
        F.sum(F.when(conversion, money_value("conversion_value")).otherwise(0.0)).alias("revenue"),
    ).select(
        session_id().alias("session_id"),
        "user_id",
        F.col("_steps.channel").alias("path"),
        "touches",
        "converted",
        "revenue",
    )
