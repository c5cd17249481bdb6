"""Structured Streaming over the touch log.

The touch log arrives as Parquet files in a landing folder (or one file). Each
micro-batch is merged into a stored log of first deliveries, one folder per
arrival day: a row is added unless its event id is stored already. A copy repeats
its arrival time, so only the days in the batch are read for that, and a file that
arrives months late is merged like any other.

Results that are revised (running totals, sessions renumbered by a late touch,
edge counts) are kept as a changelog with the batch id. A batch that runs again
finds its touches stored, appends nothing to the log and the same rows to the
changelog, so a restart yields the same final tables.

Spark's file stream never opens a file of a known name again. When a file that was read has
been replaced, the stream therefore starts anew over all files, and the log takes the touches
it does not have.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchcredit.functions import elapsed_micros, is_conversion, money_value, standard_channel, whole_minutes
from touchcredit.operators.cleaning import TOUCH_COLUMNS, touch_rejection_reason
from touchcredit.plans.store import exists, list_dirs
from touchcredit.schemas import TOUCHPOINTS


def _fs_status(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hpath)


def stream_source_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: a folder as is, a single file as a glob."""
    clean = path.rstrip("/")
    if _fs_status(spark, clean).isDirectory():
        return clean
    return f"{clean[:-1]}[{clean[-1]}]"


def read_touch_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The touch log as a stream under the fixed nine-column schema."""
    reader = spark.readStream.schema(TOUCHPOINTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_source_path(spark, path))


def first_deliveries(batch: DataFrame) -> DataFrame:
    """One row per event id; copies are dropped after the shuffle, so no task sorts all that it reads."""
    return batch.select(*TOUCH_COLUMNS).repartition("event_id").dropDuplicates(["event_id"])


class TouchLog:
    """Stored first deliveries, by arrival day, with the batch that brought each."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def read(self) -> DataFrame:
        """All stored touches with ``batch_id`` and ``arrival_day``."""
        if not exists(self.spark, self.path):
            empty = self.spark.createDataFrame([], TOUCHPOINTS)
            return empty.withColumns({"batch_id": F.lit(0).cast("bigint"), "arrival_day": F.to_date("received_at")})
        return self.spark.read.parquet(self.path)

    def add(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Store the batch's new touches and return them; a repeated batch returns the same."""
        day = F.to_date("received_at").alias("arrival_day")
        days = [row[0] for row in batch.select(day).distinct().collect()]
        arrived = first_deliveries(batch).select("*", day)
        stored = self.read().where(F.col("arrival_day").isin(days)).select("event_id")
        new = arrived.join(stored, "event_id", "left_anti").withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        new.write.mode("append").partitionBy("arrival_day").parquet(self.path)
        return self.read().where(F.col("arrival_day").isin(days) & (F.col("batch_id") == batch_id)).select(*TOUCH_COLUMNS)

    def valid(self) -> DataFrame:
        """Touches that pass validation, as they came."""
        return self.read().where(touch_rejection_reason().isNull()).select(*TOUCH_COLUMNS)

    def quarantine(self) -> DataFrame:
        """The other touches, each with its ``reason``."""
        reason = touch_rejection_reason().alias("reason")
        return self.read().select(*TOUCH_COLUMNS, reason).where(F.col("reason").isNotNull())


class SourceFiles:
    """The files a stream has read, and which of its runs over them is the current one."""

    COLUMNS = ["file", "size", "changed"]

    def __init__(self, spark: SparkSession, source: str, state_dir: str):
        self.spark = spark
        self.read_path = f"{state_dir}/sources"
        self.checkpoints = f"{state_dir}/_checkpoints"
        listing = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
        self.found = listing.load(stream_source_path(spark, source)).select(*self.identity()).persist()

    @staticmethod
    def identity() -> list[F.Column]:
        """Columns that tell a file, and a new file under its name, from others."""
        meta = F.col("_metadata")
        return [meta["file_path"].alias("file"), meta["file_size"].alias("size"), meta["file_modification_time"].alias("changed")]

    def run(self) -> int:
        """Number of the run to go on with: a new one if a file that was read has been replaced."""
        runs = [int(name) for name in list_dirs(self.spark, self.checkpoints)]
        if not exists(self.spark, self.read_path):
            return max(runs, default=0)
        known = self.spark.read.parquet(self.read_path)
        replaced = self.found.join(known, "file", "left_semi").join(known, self.COLUMNS, "left_anti")
        return max(runs, default=0) + (not replaced.isEmpty())

    def add(self, files: DataFrame) -> None:
        """Record files as read."""
        files.select(*self.COLUMNS).distinct().write.mode("append").parquet(self.read_path)

    def finish(self) -> None:
        """Record all files that were there when the run began, empty ones included."""
        self.add(self.found)
        self.found.unpersist()


def ingest_touchpoints(
    spark: SparkSession,
    source: str,
    state_dir: str,
    then: Callable[[DataFrame, int], None] | None = None,
    max_files_per_trigger: int | None = None,
) -> TouchLog:
    """Merge what has arrived into the log under ``state_dir``, until the source is drained.

    ``then`` gets the new touches of each batch and its id. Calling this again with the same
    ``state_dir`` goes on from there: new and replaced files are merged, nothing is lost or
    stored twice.
    """
    log, files = TouchLog(spark, f"{state_dir}/touches"), SourceFiles(spark, source, state_dir)
    run = files.run()

    def merge(batch: DataFrame, batch_id: int) -> None:
        number = (run << 32) + batch_id  # batches count from 0 in each run
        new = log.add(batch, number)
        if then is not None:
            then(new, number)
        files.add(batch)

    stream = read_touch_stream(spark, source, max_files_per_trigger).select("*", *files.identity())
    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", f"{files.checkpoints}/{run}")
    writer.trigger(availableNow=True).start().awaitTermination()
    files.finish()
    return log


def running_totals(
    spark: SparkSession,
    source: str,
    state_dir: str,
    summarize: Callable[[DataFrame], DataFrame],
    keys: list[str],
    merge: dict[str, Callable],
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Totals per key, kept by adding up what each batch's new touches contribute.

    ``summarize`` turns touches into rows of ``keys`` and values; ``merge`` names the
    function that combines each value over batches.
    """
    changes = f"{state_dir}/changes"

    def append(new: DataFrame, batch_id: int) -> None:
        summarize(new).withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(changes)

    ingest_touchpoints(spark, source, state_dir, append, max_files_per_trigger)
    if not exists(spark, changes):
        return summarize(spark.createDataFrame([], TOUCHPOINTS))
    once = spark.read.parquet(changes).groupBy("batch_id", *keys).agg(*(F.max(v).alias(v) for v in merge))
    return once.groupBy(*keys).agg(*(combine(value).alias(value) for value, combine in merge.items()))


# --------------------------------------------------------------------------
# Running aggregates
# --------------------------------------------------------------------------


def late_touch_counts(stream: DataFrame, late_minutes: int = 60) -> DataFrame:
    """Per arrival day: touches, touches later than ``late_minutes``, largest delay."""
    known = stream.where(F.col("event_time").isNotNull())
    delay_us = elapsed_micros("event_time", "received_at")
    return known.groupBy(F.to_date("received_at").alias("received_day")).agg(
        F.count(F.lit(1)).alias("touches"),
        F.count_if(delay_us > F.lit(late_minutes * 60_000_000)).alias("late_touches"),
        F.max(whole_minutes("event_time", "received_at")).alias("max_delay_minutes"),
    )


def last_click_revenue(stream: DataFrame) -> DataFrame:
    """Per event day and channel: conversions and their value (last click)."""
    conversions = stream.where(
        F.col("user_id").isNotNull() & F.col("event_time").isNotNull() & is_conversion("interaction")
    )
    return conversions.groupBy(
        F.to_date("event_time").alias("day"), standard_channel("source").alias("channel")
    ).agg(
        F.count(F.lit(1)).alias("conversions"),
        F.sum(money_value("conversion_value")).alias("revenue"),
    )
