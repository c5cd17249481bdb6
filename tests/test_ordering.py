"""Ordering stays balanced and exact when one user's touches come in a burst."""

from __future__ import annotations

from pyspark.sql import functions as F

from touchcredit.operators import journeys, ordering
from touchcredit.operators.ordering import HotUserSplit, sequence_touches, with_user_parts


def burst(spark, touches: int):
    """One user's touches, all within one second and each delivered twice, beside 100 quiet users."""
    time = F.expr("timestamp_ntz'2026-03-01 12:00:00' + make_dt_interval(0, 0, 0, (id % 7) / 10)")
    busy = spark.range(touches).select(F.col("id").alias("event_id"), F.lit(1).cast("bigint").alias("user_id"), time.alias("event_time"))
    quiet = spark.range(100).select(
        (F.col("id") + touches).alias("event_id"), (F.col("id") + 2).alias("user_id"), time.alias("event_time")
    )
    return busy.unionByName(busy).unionByName(quiet)


def test_burst_within_a_second_spreads_over_parts(spark):
    parted = with_user_parts(burst(spark, 100_000))
    sizes = {(r.user_id == 1, r._part): r["count"] for r in parted.groupBy("user_id", "_part").count().collect()}
    busy = [n for (is_busy, _), n in sizes.items() if is_busy]
    assert sum(busy) == 100_000
    assert len(busy) >= 4
    assert max(busy) <= 40_000
    assert all(part is None for is_busy, part in sizes if not is_busy)


def test_positions_in_a_burst_have_no_gaps(spark):
    ordered = sequence_touches(
        burst(spark, 3_000),
        channel=F.lit("email"),
        conversion=F.lit(False),
        value=F.lit(0.0),
        split=HotUserSplit(rows_per_part=100),
    )
    rows = ordered.where("user_id = 1").orderBy("seq").select("seq", "event_time", "event_id", "session_seq").collect()
    assert [r.seq for r in rows] == list(range(1, 3_001))
    assert [(r.event_time, r.event_id) for r in rows] == sorted((r.event_time, r.event_id) for r in rows)
    assert {r.session_seq for r in rows} == {1}


def test_longer_logs_are_ordered_in_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(ordering, "TOUCHES_PER_TASK", 100)
    touches = burst(spark, 5_000).withColumn("user_id", F.col("event_id") % 500)
    ordered = sequence_touches(touches, channel=F.lit("direct"), conversion=F.lit(False), value=F.lit(0.0))
    largest = ordered.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    assert largest < 300


def test_long_logs_keep_their_tasks_where_the_session_allows_more(spark, monkeypatch):
    monkeypatch.setattr(ordering, "TOUCHES_PER_TASK", 100)
    touches = burst(spark, 5_000).withColumn("user_id", F.col("event_id") % 500)
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "400")
    try:
        ordered = sequence_touches(touches, channel=F.lit("direct"), conversion=F.lit(False), value=F.lit(0.0))
        largest = ordered.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)
    assert largest < 300


def test_touches_of_a_very_active_converter_are_dealt_to_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(ordering, "TOUCHES_PER_TASK", 2_000)
    touches = burst(spark, 100_000).select(
        "event_id", "user_id", "event_time", F.lit("direct").alias("source"),
        F.when(F.col("event_id") == 7, "conversion").otherwise("click").alias("interaction"), F.lit(1.0).alias("conversion_value"),
    )
    for kept in (journeys.prepare_model_input(touches), journeys.converter_history(touches)):
        sizes = [row[1] for row in kept.groupBy(F.spark_partition_id()).count().collect()]
        assert sum(sizes) == 100_000
        assert max(sizes) < 60_000
