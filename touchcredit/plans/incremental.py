"""Keep sessions, the mart and journey edges current as touches arrive.

Touches are stored by the day on which they happened. A batch orders a user's touches anew on
those days only for which it brings some, late ones included, and appends them with the time of
the run; the newest rows of a user's day count. So the work for a batch follows its size, not
the length of the stored history. Each stored touch has its place, its session and the channel
before it within the day. What a user did on earlier days moves these on, and one row per user
and day is enough to tell: a late touch renumbers all later sessions without rewriting them.

Re-running a batch finds its touches stored and appends the same rows again, so retries and
restarts never change the result, and nothing stored is ever deleted.

``daily_incremental_mart`` drives this by arrival day and records each
finished day; ``touchcredit.streaming`` drives it from a micro-batch stream.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from touchcredit.functions import is_conversion, standard_campaign, standard_channel, whole_minutes
from touchcredit.operators import markov
from touchcredit.operators.cleaning import TOUCH_COLUMNS
from touchcredit.operators.ordering import TOUCHES_PER_TASK, spread
from touchcredit.operators.sessions import OUTCOME_COLUMNS, SESSION_LAYER_COLUMNS, session_id
from touchcredit.plans.store import delete_folder, list_dirs, new_version, write_text
from touchcredit.schemas import TOUCHPOINTS

# What a stored history keeps of each touch: all of it, or what edges alone need.
SESSIONS = tuple(TOUCH_COLUMNS)
EDGES = tuple(OUTCOME_COLUMNS)

_DAY = "event_day"
_ORDERED = (
    "place long, previous_channel string, openings long, day_start timestamp_ntz, day_converted boolean, "
    "is_last boolean, version long, event_day date"
)
_TOUCHES_WORTH_A_TASK = 10_000


class UserHistoryRefresh:
    """Touches under ``state_dir``, ordered within each user's days.

    ``columns`` are the raw columns to keep; ``EDGES`` has no sessions layer or mart.
    """

    def __init__(
        self, spark: SparkSession, state_dir: str, columns: tuple[str, ...] = SESSIONS, gap_minutes: int = 30
    ):
        self.spark = spark
        self.columns = list(columns)
        self.gap_minutes = gap_minutes
        self.path = f"{state_dir}/user_days"
        touch = StructType([TOUCHPOINTS[name] for name in columns])
        self.schema = StructType(touch.fields + StructType.fromDDL(_ORDERED).fields)

    def _stored(self, days: list[dt.date] | None = None) -> DataFrame:
        """All stored rows, or those of some days, outdated ones included."""
        found = list_dirs(self.spark, self.path)
        if days is not None:
            found = sorted({f"{_DAY}={day}" for day in days}.intersection(found))
        if not found:
            return self.spark.createDataFrame([], self.schema)
        paths = [self.path] if days is None else [f"{self.path}/{name}" for name in found]
        return self.spark.read.schema(self.schema).option("basePath", self.path).parquet(*paths)

    def stored_touches(self) -> DataFrame:
        return self._current().select(*self.columns)

    def apply(self, batch: DataFrame) -> None:
        """Merge one batch of raw touches and refresh the user days that it reaches."""
        known = (
            batch.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
            .select(*self.columns, F.to_date("event_time").alias(_DAY))
        )
        sizes = {row[0]: row[1] for row in known.groupBy(_DAY).count().collect()}
        if not sizes:
            return
        reached = known.select("user_id", _DAY).distinct()
        stored = self._stored(list(sizes)).select(*known.columns).join(reached, ["user_id", _DAY], "left_semi")
        # A group of users per task and day: few files, each of one day, and work for every core.
        largest, cores = max(sizes.values()), self.spark.sparkContext.defaultParallelism
        share = min(cores * largest // sum(sizes.values()), largest // _TOUCHES_WORTH_A_TASK)
        groups = 1 + max(share, largest // TOUCHES_PER_TASK)
        touches = (
            known.unionByName(stored)
            .withColumn("_group", F.pmod(F.xxhash64("user_id"), F.lit(groups)))
            .repartition(len(sizes) * groups, _DAY, "_group")
            .distinct()
        )
        in_day = Window.partitionBy(_DAY, "_group", "user_id")
        order = in_day.orderBy("event_time", "event_id")
        gap = whole_minutes(F.lag("event_time").over(order), "event_time")
        ordered = touches.withColumns(
            {
                "place": F.row_number().over(order).cast("bigint"),
                "previous_channel": F.lag(standard_channel("source")).over(order),
                "_opens": F.coalesce((gap > self.gap_minutes).cast("bigint"), F.lit(0)),
                "_touches": F.count(F.lit(1)).over(in_day),
                "day_start": F.min("event_time").over(in_day),
                "day_converted": F.max(is_conversion("interaction")).over(in_day),
            }
        ).withColumns(
            {
                "openings": F.sum("_opens").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
                "is_last": F.col("place") == F.col("_touches"),
                "version": F.lit(time.time_ns()).cast("bigint"),
            }
        )
        ordered.select(*self.schema.names).write.mode("append").partitionBy(_DAY).parquet(self.path)

    def _current(self) -> DataFrame:
        """Every stored touch once, with its place in the user's whole history.

        Adds ``seq``, ``user_touches``, ``session_seq``, ``user_converted`` and ``channel``, and
        gives ``previous_channel`` across days.
        """
        stored = self._stored()
        rows = stored.count()
        versions = Window.partitionBy("user_id", _DAY).orderBy(F.desc("version"))
        by_user = Window.partitionBy("user_id")
        days = by_user.orderBy(_DAY)
        before = days.rowsBetween(Window.unboundedPreceding, -1)
        last_time = F.lag("event_time").over(days)
        opens = last_time.isNull() | (whole_minutes(last_time, "day_start") > self.gap_minutes)
        key = ["user_id", _DAY, "version"]
        ends = stored.where("is_last").select(
            *key, "event_time", "day_start", "place", "openings", "day_converted", standard_channel("source").alias("_channel")
        )
        earlier = (
            spread(ends, rows, "user_id")
            .withColumn("_newest", F.row_number().over(versions))
            .where("_newest = 1")
            .withColumns({"_opens": opens.cast("bigint"), "_channel_before": F.lag("_channel").over(days)})
            .select(
                *key,
                "_channel_before",
                F.coalesce(F.sum("place").over(before), F.lit(0)).alias("_touches_before"),
                (F.coalesce(F.sum(F.col("_opens") + F.col("openings")).over(before), F.lit(0)) + F.col("_opens")).alias("_sessions_before"),
                F.sum("place").over(by_user).alias("user_touches"),
                F.max("day_converted").over(by_user).alias("user_converted"),
            )
        )
        return spread(stored, rows, *key).join(spread(earlier, rows, *key), key).withColumns(
            {
                "seq": F.col("_touches_before") + F.col("place"),
                "session_seq": F.col("_sessions_before") + F.col("openings"),
                "previous_channel": F.coalesce("previous_channel", "_channel_before"),
                "channel": standard_channel("source"),
            }
        )

    def current_sessions(self) -> DataFrame:
        """Every stored touch with its current session (and the user's outcome)."""
        return self._current().select(
            session_id().alias("session_id"),
            "event_id",
            "user_id",
            "event_time",
            F.lower("source").alias("source"),
            "medium",
            standard_campaign("campaign").alias("campaign_name"),
            "interaction",
            "conversion_value",
            "session_seq",
            F.col("user_converted").alias("converted"),
        )

    def current_mart(self) -> DataFrame:
        return self.current_sessions().where(F.col("converted")).select(*SESSION_LAYER_COLUMNS)

    def current_edges(self) -> DataFrame:
        """(src, dst, n) over the current journeys of all users."""
        steps = markov.journey_steps(self._current())
        return markov.named(steps.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n")))


def finished_days(spark: SparkSession, state_dir: str) -> set[str]:
    """Names of merged arrival days, each with the count and checksum of what had arrived."""
    return set(list_dirs(spark, f"{state_dir}/merged"))


def daily_incremental_mart(
    spark: SparkSession,
    touchpoints: DataFrame,
    state_dir: str,
    max_days: int | None = None,
) -> UserHistoryRefresh:
    """Merge the touch log into the stored sessions and mart, one arrival day at a time.

    A finished day is recorded under ``state_dir`` with the number and a checksum of its
    rows. A day whose rows are still the same is skipped, so a stopped run resumes where it
    left off. A day that has gained rows since, even months later, is merged again, which adds
    only those. ``max_days`` limits how many days this call processes (a run that stops
    early). One row per arrival day is all that is collected. The log is read once to deal
    the days to be merged into folders, which are deleted at the end.
    """
    refresh = UserHistoryRefresh(spark, state_dir)
    arrived = touchpoints.withColumn("arrival_day", F.to_date("received_at"))
    checksum = F.sum(F.xxhash64("event_id").cast("decimal(38,0)")).cast("string")
    days = arrived.groupBy("arrival_day").agg(F.count(F.lit(1)), checksum).orderBy("arrival_day").collect()
    done = finished_days(spark, state_dir)
    marked = [(day, f"{day}_{rows}_{total}") for day, rows, total in days]
    open_days = [(day, marker) for day, marker in marked if marker not in done][:max_days]
    if not open_days:
        return refresh
    dealt = f"{state_dir}/arrivals/{new_version()}"
    try:
        waiting = arrived.where(F.col("arrival_day").isin([day for day, _ in open_days]))
        waiting.hint("rebalance", F.col("arrival_day")).write.partitionBy("arrival_day").parquet(dealt)
        for day, marker in open_days:
            refresh.apply(spark.read.schema(TOUCHPOINTS).parquet(f"{dealt}/arrival_day={day}"))
            write_text(spark, f"{state_dir}/merged/{marker}/_DONE", marker)
    finally:
        delete_folder(spark, dealt)
    return refresh
