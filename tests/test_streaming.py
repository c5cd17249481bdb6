"""Streaming and incremental jobs end equal to their batch counterparts,
also when stopped and resumed."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import assert_same, spark_result
from touchcredit.operators import cleaning, markov, sessions
from touchcredit.operators.journeys import sequenced_journeys
from touchcredit.plans.incremental import UserHistoryRefresh, daily_incremental_mart
from touchcredit.schemas import TOUCHPOINTS
from touchcredit.streaming import touch_stream
from touchcredit.streaming.journeys_stream import refresh_from_stream


def made_up_touches(seed: int = 7, users: int = 12, days: int = 6):
    """A small made-up touch log: late arrivals, re-deliveries, ties, NULL users."""
    rng = random.Random(seed)
    start = dt.datetime(2026, 3, 1)
    rows = []
    event_id = 1
    channels = ["Facebook", "facebook ", "Google Ads", "direct", None, "TikTok"]
    for user in range(1, users + 1):
        t = start + dt.timedelta(minutes=rng.randint(0, 600))
        for _ in range(rng.randint(1, 9)):
            t += dt.timedelta(minutes=rng.choice([5, 29, 30, 31, 45, 200, 1500]))
            conv = rng.random() < 0.25
            late = rng.random() < 0.2
            received = t + (dt.timedelta(days=rng.randint(1, 3)) if late else dt.timedelta(seconds=30))
            received = min(received, start + dt.timedelta(days=days, hours=23))
            rows.append(
                (
                    event_id,
                    user if rng.random() > 0.05 else None,
                    t,
                    rng.choice(channels),
                    "cpc",
                    rng.choice(["Spring Promo", "spring_promo", None]),
                    "conversion" if conv else rng.choice(["click", "click", "CLICK"]),
                    round(rng.uniform(0, 200), 2) if conv else None,
                    received,
                )
            )
            event_id += 1
    rows += rng.sample(rows, 8)
    return rows


@pytest.fixture(scope="module")
def log(spark):
    return spark.createDataFrame(made_up_touches(), schema=TOUCHPOINTS)


@pytest.fixture(scope="module")
def landing(spark, log):
    """The log as one Parquet folder per arrival day, in arrival order."""
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    days = sorted(r.d for r in log.select(F.to_date("received_at").alias("d")).distinct().collect())
    folders = []
    for k, day in enumerate(days):
        path = f"{root}/all/part-{k:03d}"
        log.where(F.to_date("received_at") == F.lit(day)).coalesce(1).write.parquet(path)
        folders.append(path)
    return root, folders


def _land(spark, folders, target):
    """Copy arrival-day folders into a landing folder as single files."""
    os.makedirs(target, exist_ok=True)
    for f in folders:
        part = [p for p in os.listdir(f) if p.endswith(".parquet")][0]
        name = os.path.basename(f) + ".parquet"
        if not os.path.exists(f"{target}/{name}"):
            with open(f"{f}/{part}", "rb") as src, open(f"{target}/{name}", "wb") as dst:
                dst.write(src.read())


def test_ingest_resumes_without_loss_or_duplicates(spark, log, landing):
    root, folders = landing
    source, state = f"{root}/ingest_src", f"{root}/ingest_state"
    _land(spark, folders[:2], source)
    touch_stream.ingest_touchpoints(spark, source, state, max_files_per_trigger=1)
    _land(spark, folders, source)
    stored = touch_stream.ingest_touchpoints(spark, source, state, max_files_per_trigger=1)
    expected = cleaning.validate_touchpoints(log)
    assert_same(spark_result(stored.valid()), spark_result(expected.valid))
    assert_same(spark_result(stored.quarantine()), spark_result(expected.quarantine))


def test_ingest_keeps_files_that_arrive_long_after_others(spark, log, landing):
    root, folders = landing
    source, state = f"{root}/back_src", f"{root}/back_state"
    month_ago = log.withColumns(
        {"event_id": F.col("event_id") + 1000, "received_at": F.expr("received_at - interval 40 days")}
    )
    month_ago.coalesce(1).write.parquet(f"{root}/back/part-900")
    _land(spark, folders, source)
    touch_stream.ingest_touchpoints(spark, source, state)
    _land(spark, [f"{root}/back/part-900"], source)
    stored = touch_stream.ingest_touchpoints(spark, source, state)
    assert stored.read().count() == 2 * log.select("event_id").distinct().count()


def test_repeated_batch_adds_nothing(spark, log, landing):
    stored = touch_stream.TouchLog(spark, f"{landing[0]}/repeated")
    first = {r.event_id for r in stored.add(log, 3).collect()}
    again = {r.event_id for r in stored.add(log, 3).collect()}
    assert first == again == {r.event_id for r in log.collect()}
    assert stored.read().count() == len(first)
    assert stored.add(log, 4).count() == 0


def test_stream_sessions_and_edges_match_batch(spark, log, landing):
    root, folders = landing
    source, state = f"{root}/sess_src", f"{root}/sess_state"
    _land(spark, folders[:3], source)
    refresh_from_stream(spark, source, state, max_files_per_trigger=2)
    _land(spark, folders, source)
    refresh = refresh_from_stream(spark, source, state, max_files_per_trigger=2)
    got = refresh.current_sessions().select("event_id", "user_id", "session_seq", "session_id")
    assert_same(spark_result(got), spark_result(sessions.sessionize(log)))
    steps = markov.journey_steps(sequenced_journeys(log))
    expected_edges = steps.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))
    assert_same(spark_result(refresh.current_edges()), spark_result(expected_edges))


def test_stream_aggregates_match_batch(spark, log, landing):
    root, folders = landing
    source = f"{root}/agg_src"
    _land(spark, folders, source)
    for name, build, keys, merge in [
        ("revenue", touch_stream.last_click_revenue, ["day", "channel"], {"conversions": F.sum, "revenue": F.sum}),
        (
            "late",
            touch_stream.late_touch_counts,
            ["received_day"],
            {"touches": F.sum, "late_touches": F.sum, "max_delay_minutes": F.max},
        ),
    ]:
        state = f"{root}/agg_{name}"
        got = touch_stream.running_totals(spark, source, state, build, keys, merge, max_files_per_trigger=1)
        expected = build(cleaning.dedupe_touchpoints(log))
        assert_same(spark_result(got), spark_result(expected))


def test_day_that_is_still_filling_is_merged_again(spark, log):
    state = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    day = log.where("to_date(received_at) = (SELECT date'2026-03-02')")
    morning = day.where("event_id % 2 = 0")
    daily_incremental_mart(spark, morning, state)
    refresh = daily_incremental_mart(spark, day, state)
    assert_same(spark_result(refresh.current_mart()), spark_result(sessions.attribution_mart(day)))


def test_daily_incremental_mart_resumes_to_batch_result(spark, log):
    state = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    daily_incremental_mart(spark, log, state, max_days=2)
    refresh = daily_incremental_mart(spark, log, state)
    expected = spark_result(sessions.attribution_mart(log))
    assert_same(spark_result(refresh.current_mart()), expected)
    again = daily_incremental_mart(spark, log, state)
    assert_same(spark_result(again.current_mart()), expected)


def test_touch_that_arrives_late_reaches_a_finished_day(spark, log):
    state = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    late = log.agg(F.max_by("event_id", F.struct(-F.to_date("received_at").cast("timestamp").cast("long"), "event_id"))).scalar()
    first = log.where(F.col("event_id") != late)
    daily_incremental_mart(spark, first, state)
    expected = spark_result(sessions.attribution_mart(log))
    for _ in range(2):
        refresh = daily_incremental_mart(spark, log, state)
        assert_same(spark_result(refresh.current_mart()), expected)
    assert refresh.stored_touches().count() == sessions.sessionize(log).count()


def test_replaced_file_is_read_again(spark, log, tmp_path):
    """The stream's only file is written anew with more rows; a further run changes nothing."""
    source, state = str(tmp_path / "touchpoints.parquet"), str(tmp_path / "state")

    def revenue(part):
        merge = {"conversions": F.sum, "revenue": F.sum}
        got = touch_stream.running_totals(spark, source, state, touch_stream.last_click_revenue, ["day", "channel"], merge)
        assert_same(spark_result(got), spark_result(touch_stream.last_click_revenue(cleaning.dedupe_touchpoints(part))))

    for name, part in (("first", log.where("event_id > 9")), ("second", log)):
        part.coalesce(1).write.parquet(str(tmp_path / name))
        (written,) = [p for p in os.listdir(tmp_path / name) if p.endswith(".parquet")]
        os.replace(tmp_path / name / written, source)
        revenue(part)
    revenue(log)
    assert touch_stream.TouchLog(spark, f"{state}/touches").read().count() == log.select("event_id").distinct().count()


def test_new_touches_leave_other_days_as_stored(spark, tmp_path):
    """Sessions go on over midnight and are renumbered by a late touch, with one row written per touch."""
    refresh = UserHistoryRefresh(spark, str(tmp_path))
    times = [dt.datetime(2026, 3, 2, 23, 50), dt.datetime(2026, 3, 3, 0, 5), dt.datetime(2026, 3, 1, 9)]
    rows = [(k, 1, t, "direct", "none", None, "click", None, t) for k, t in enumerate(times)]
    for row, sessions_now in zip(rows, [{0: "1-1"}, {0: "1-1", 1: "1-1"}, {0: "1-2", 1: "1-2", 2: "1-1"}]):
        refresh.apply(spark.createDataFrame([row], TOUCHPOINTS))
        assert {r.event_id: r.session_id for r in refresh.current_sessions().collect()} == sessions_now
    assert sum(r["count"] for r in spark.read.parquet(refresh.path).groupBy("event_id").count().collect()) == len(rows)


def test_copies_are_dropped_only_after_the_shuffle(spark):
    batch = spark.createDataFrame(made_up_touches(), TOUCHPOINTS)
    first = touch_stream.first_deliveries(batch.unionByName(batch))
    before_shuffle = first._jdf.queryExecution().executedPlan().toString().split("Exchange")[-1]
    assert "Aggregate" not in before_shuffle
    assert first.count() == batch.select("event_id").distinct().count()
