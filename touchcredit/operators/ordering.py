"""Per-user ordering of touches that stays balanced when one user is huge.

Sessions, journeys, Markov steps and position credit all need each user's
touches in order (``event_time``, then ``event_id``): the position of a touch,
the touch before it, running counts. A window partitioned by ``user_id`` would
send every touch of a user to one task, and the touch log has a shared device
holding a large share of all rows. So ordering runs in two levels:

1. Very active users are cut into parts of about equally many touches, each a
   contiguous stretch of the user's order; every other user is one part. The log is
   shuffled once, by ``(user_id, part)``. Copies of a touch share both, so they are
   removed there, and windows number, lag and count inside each part, in parallel.
2. One summary row per part of a split user (row count, first and last touch,
   session openings, ...) goes through a second, small window over the parts
   of the user. It supplies the offsets that turn part-local results into
   user-wide ones, and these are joined back on ``(user_id, part)``.

Parts begin at touches drawn by hash, so a burst of touches within one second is cut like
any other stretch.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchcredit.functions import DIRECT_CHANNEL, whole_minutes

_PART = "_part"

# Touches drawn for each part: more draws make parts more even.
_DRAWS_PER_PART = 32

TOUCHES_PER_TASK = 200_000


def spread(frame: DataFrame, rows: int, *keys: str) -> DataFrame:
    """Deal ``frame`` to tasks by ``keys``, each taking about ``TOUCHES_PER_TASK`` of many ``rows``.

    So a task needs no more memory for a longer log. Spark may merge small tasks as long as
    there is one for every core; with more, their number is fixed, as merging goes by
    compressed size and would put millions of touches into one task. Frames dealt for the same
    ``rows`` and ``keys`` join without moving again.
    """
    tasks = 1 + rows // TOUCHES_PER_TASK
    if tasks > frame.sparkSession.sparkContext.defaultParallelism:
        return frame.repartition(tasks, *keys)
    return frame.repartition(*keys)


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


@dataclass(frozen=True)
class HotUserSplit:
    """How users with very many touches are cut into parts.

    rows_per_part: touches in a part; users with fewer stay whole.
    max_parts:     parts hold at least this fraction of the whole log (one in
                   ``max_parts``), so all users together have about that many part
                   starts at most, however large the log. They fit a broadcast.
    enabled:       ``False`` keeps every user whole (one window per user).
    """

    rows_per_part: int = 20_000
    max_parts: int = 65_536
    enabled: bool = True


DEFAULT_SPLIT = HotUserSplit()


def part_starts(touches: DataFrame, split: HotUserSplit = DEFAULT_SPLIT) -> DataFrame:
    """(user_id, starts) of users to split: the touches that open a new part, in order."""
    one_in = max(1, split.rows_per_part // _DRAWS_PER_PART)
    drawn = (
        touches.select("user_id", "event_time", "event_id")
        .where(F.pmod(F.xxhash64("event_id"), F.lit(one_in)) == 0)
        .distinct()
    )
    # The draw also tells how long the log is, so it is read once for both. Only where parts
    # have to be larger than asked for are some of the draws left out again.
    share = F.count(F.lit(1)) * one_in / F.lit(split.max_parts)
    rows = drawn.agg(F.greatest(F.lit(split.rows_per_part), F.ceil(share))).scalar()
    fewer = F.greatest(F.lit(1), F.floor(rows / F.lit(one_in * _DRAWS_PER_PART)))
    drawn = drawn.where(F.pmod(F.xxhash64(F.lit(1), "event_id"), fewer) == 0)
    place = F.row_number().over(Window.partitionBy("user_id").orderBy("event_time", "event_id"))
    return (
        drawn.withColumn("_place", place)
        .where(F.col("_place") % F.ceil(rows / (fewer * one_in)) == 0)
        .groupBy("user_id")
        .agg(F.sort_array(F.collect_list(F.struct("event_time", "event_id"))).alias("_starts"))
    )


def _starts_up_to_touch(starts: Column) -> Column:
    """How many of the sorted ``starts`` lie at or before the touch, by binary search."""
    touch = F.struct("event_time", "event_id")

    def advance(found: Column, step: Column) -> Column:
        reached = found + step
        fits = (reached <= F.size(starts)) & (F.get(starts, reached - 1) <= touch)
        return F.when(fits, reached).otherwise(found)

    steps = F.array(*(F.lit(1 << bit) for bit in reversed(range(24))))
    return F.aggregate(steps, F.lit(0), advance)


def with_user_parts(
    touches: DataFrame, split: HotUserSplit = DEFAULT_SPLIT, rows: int | None = None
) -> DataFrame:
    """Distinct touches with ``_part``, shuffled by user and part; ``rows`` is their number, if known.

    ``_part`` is NULL for ordinary users and numbers the stretches of split ones: every
    touch of part ``k`` precedes every touch of part ``k+1``.
    """
    if split.enabled:
        starts = F.col("_starts")
        parted = (
            touches.join(F.broadcast(part_starts(touches, split)), "user_id", "left")
            .withColumn(_PART, F.when(starts.isNotNull(), _starts_up_to_touch(starts)))
            .drop("_starts")
        )
    else:
        parted = touches.withColumn(_PART, F.lit(None).cast("int"))
    return spread(parted, touches.count() if rows is None else rows, "user_id", _PART).distinct()


def sequence_touches(
    touches: DataFrame,
    *,
    channel: Column | str = "channel",
    conversion: Column | str = "conversion",
    value: Column | str = "conversion_value",
    gap_minutes: int = 30,
    split: HotUserSplit = DEFAULT_SPLIT,
) -> DataFrame:
    """Annotate each touch with its place in its user's ordered journey.

    ``touches`` needs ``user_id``, ``event_time`` and ``event_id`` (all set);
    equal rows are copies and count once. ``channel``, ``conversion`` (boolean) and ``value``
    (a number, no NULL) may be column names or expressions. Added columns:

    seq                       1-based position in the user's order
    user_touches              number of touches of the user
    previous_event_time       time of the touch before, NULL on the first
    previous_channel          channel of the touch before, NULL on the first
    minutes_since_last_click  whole minutes since the touch before
    is_new_session            1 on the first touch and after a gap of more than
                              ``gap_minutes`` whole minutes, else 0
    session_seq               session openings so far, counting from 1
    user_converted            whether any touch of the user is a conversion
    user_max_value            largest value over the user's touches
    last_non_direct           channel of the latest touch up to and including
                              this one whose channel is not 'direct'

    Unused annotations are pruned by the optimizer. Columns of ``touches`` are not, as
    copies are told by all of them, so callers pass only what they read.
    """
    rows = touches.count()
    parted = with_user_parts(touches, split, rows).withColumns(
        {"_ch": _as_col(channel), "_cv": _as_col(conversion), "_val": _as_col(value)}
    )
    order = ["event_time", "event_id"]
    in_part = Window.partitionBy("user_id", _PART)
    w1 = in_part.orderBy(*order)
    running = w1.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    gap = F.lit(gap_minutes)

    level1 = (
        parted.withColumns(
            {
                "_lpos": F.row_number().over(w1),
                "_lprev_t": F.lag("event_time").over(w1),
                "_lprev_c": F.lag("_ch").over(w1),
                "_gn": F.count(F.lit(1)).over(in_part),
                "_gconv": F.max("_cv").over(in_part),
                "_gmax": F.max("_val").over(in_part),
                "_llnd": F.last(
                    F.when(F.col("_ch") != F.lit(DIRECT_CHANNEL), F.col("_ch")), ignorenulls=True
                ).over(running),
            }
        )
        .withColumn(
            "_lflag",
            F.when(
                F.col("_lprev_t").isNotNull()
                & (whole_minutes("_lprev_t", "event_time") > gap),
                F.lit(1),
            ).otherwise(F.lit(0)),
        )
        .withColumn("_lstarts", F.sum("_lflag").over(running))
    )

    ordered_key = F.struct("event_time", "event_id")
    summary = (
        level1.where(F.col(_PART).isNotNull())
        .groupBy("user_id", _PART)
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.min("event_time").alias("_first_t"),
            F.max("event_time").alias("_last_t"),
            F.max_by("_ch", ordered_key).alias("_last_c"),
            F.sum("_lflag").alias("_starts"),
            F.max_by(
                "_ch", F.when(F.col("_ch") != F.lit(DIRECT_CHANNEL), ordered_key)
            ).alias("_lnd"),
            F.max("_cv").alias("_conv"),
            F.max("_val").alias("_maxv"),
        )
    )
    by_user = Window.partitionBy("user_id")
    w2 = by_user.orderBy(_PART)
    before = w2.rowsBetween(Window.unboundedPreceding, -1)
    summary = (
        summary.withColumns(
            {
                "_rows_before": F.coalesce(F.sum("_n").over(before), F.lit(0)),
                "_prev_last_t": F.lag("_last_t").over(w2),
                "_prev_last_c": F.lag("_last_c").over(w2),
                "_lnd_before": F.last("_lnd", ignorenulls=True).over(before),
                "_un": F.sum("_n").over(by_user),
                "_uconv": F.max("_conv").over(by_user),
                "_umax": F.max("_maxv").over(by_user),
            }
        )
        .withColumn(
            "_first_flag",
            F.when(
                F.col("_prev_last_t").isNull()
                | (whole_minutes("_prev_last_t", "_first_t") > gap),
                F.lit(1),
            ).otherwise(F.lit(0)),
        )
        .withColumn(
            "_starts_before",
            F.coalesce(F.sum(F.col("_first_flag") + F.col("_starts")).over(before), F.lit(0)),
        )
        .select(
            "user_id",
            _PART,
            "_rows_before",
            "_prev_last_t",
            "_prev_last_c",
            "_lnd_before",
            "_un",
            "_uconv",
            "_umax",
            "_first_flag",
            "_starts_before",
        )
    )
    # Match the (user_id, part) hash layout of the big side, so the join
    # below moves only these summary rows and never re-shuffles touches.
    summary = spread(summary, rows, "user_id", _PART)

    first_in_part = F.col("_lpos") == F.lit(1)
    joined = level1.join(summary, ["user_id", _PART], "left")
    prev_t = F.when(first_in_part, F.col("_prev_last_t")).otherwise(F.col("_lprev_t"))
    out = joined.withColumns(
        {
            "seq": (F.col("_lpos") + F.coalesce(F.col("_rows_before"), F.lit(0))).cast("bigint"),
            "user_touches": F.coalesce(F.col("_un"), F.col("_gn")).cast("bigint"),
            "previous_event_time": prev_t,
            "previous_channel": F.when(first_in_part, F.col("_prev_last_c")).otherwise(
                F.col("_lprev_c")
            ),
            "session_seq": (
                F.coalesce(F.col("_starts_before"), F.lit(0))
                + F.coalesce(F.col("_first_flag"), F.lit(1))
                + F.col("_lstarts")
            ).cast("bigint"),
            "user_converted": F.coalesce(F.col("_uconv"), F.col("_gconv")),
            "user_max_value": F.coalesce(F.col("_umax"), F.col("_gmax")),
            "last_non_direct": F.coalesce(F.col("_llnd"), F.col("_lnd_before")),
        }
    )
    out = out.withColumn(
        "minutes_since_last_click", whole_minutes("previous_event_time", "event_time")
    ).withColumn(
        "is_new_session",
        F.when(
            F.col("previous_event_time").isNull() | (F.col("minutes_since_last_click") > gap),
            F.lit(1),
        ).otherwise(F.lit(0)),
    )
    keep = touches.columns + [
        "seq",
        "user_touches",
        "previous_event_time",
        "previous_channel",
        "minutes_since_last_click",
        "is_new_session",
        "session_seq",
        "user_converted",
        "user_max_value",
        "last_non_direct",
    ]
    return out.select(*keep)


def user_channel_paths(
    touches: DataFrame,
    *,
    channel: Column | str = "channel",
    conversion: Column | str = "conversion",
    value: Column | str = "conversion_value",
    split: HotUserSplit = DEFAULT_SPLIT,
) -> DataFrame:
    """One row per user: ``path`` (channels in order), ``converted``, ``max_value``.

    Each part is sorted and collected on its own; only the parts of hot users
    take a second step that concatenates their fragments in time order. The
    result holds one array per user, so a single very active user still ends
    up as one (long) row, which is what a path is.
    """
    parted = with_user_parts(touches, split).withColumns(
        {"_ch": _as_col(channel), "_cv": _as_col(conversion), "_val": _as_col(value)}
    )
    frags = parted.groupBy("user_id", _PART).agg(
        F.sort_array(F.collect_list(F.struct("event_time", "event_id", "_ch"))).alias("_items"),
        F.max("_cv").alias("converted"),
        F.max("_val").alias("max_value"),
    ).withColumn("_frag", F.transform("_items", lambda x: x["_ch"]))
    whole = frags.where(F.col(_PART).isNull()).select(
        "user_id", F.col("_frag").alias("path"), "converted", "max_value"
    )
    merged = (
        frags.where(F.col(_PART).isNotNull())
        .groupBy("user_id")
        .agg(
            F.sort_array(F.collect_list(F.struct(_PART, "_frag"))).alias("_frags"),
            F.max("converted").alias("converted"),
            F.max("max_value").alias("max_value"),
        )
        .select(
            "user_id",
            F.flatten(F.transform("_frags", lambda x: x["_frag"])).alias("path"),
            "converted",
            "max_value",
        )
    )
    return whole.unionByName(merged)
