"""From exported CSV files to the comparison of all channels with their spend."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchcredit.operators import heuristics, markov, reports
from touchcredit.operators.journeys import to_model_input
from touchcredit.operators.ordering import sequence_touches
from touchcredit.sources import csv as csv_source


def report_from_files(spark: SparkSession, touch_files: str, spend_files: str, folder: str) -> DataFrame:
    """(channel, spend, markov_value, last_click_value, lift, status) for every channel.

    ``touch_files`` and ``spend_files`` are paths that Spark can read. The parsed touches and
    the lines that do not parse are stored in ``folder``, as ``touches`` and ``quarantine``.
    Touches of the same user and time keep the order of files and lines. All spend rows
    with a campaign count, since a file cannot tell a row sent again from another one.
    """
    parsed = csv_source.read_export_files(spark, touch_files)
    parsed.quarantine.write.parquet(f"{folder}/quarantine")
    parsed.touches.write.parquet(f"{folder}/touches")
    touches = spark.read.parquet(f"{folder}/touches")
    rows = to_model_input(touches.withColumn("event_id", F.struct("file_name", "line_no")))
    fit = markov.fit_sequenced(sequence_touches(rows).where(F.col("user_converted")), rows)
    spend = (
        csv_source.read_spend_files(spark, spend_files)
        .where(F.col("campaign_name").isNotNull())
        .groupBy(F.lower("platform").alias("channel"))
        .agg(F.sum("cost").alias("spend"))
    )
    comparison = reports.outer_on_channel(
        [spend, fit.attribution(markov.ACYCLIC), heuristics.last_click_values(rows)]
    )
    return reports.channel_status(reports.channel_lift(comparison)).select(
        "channel", "spend", "markov_value", "last_click_value", "lift", "status"
    )
