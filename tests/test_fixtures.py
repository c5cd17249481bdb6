"""Hand-traced cases: sessions, the three models, cycles, filters."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from journeys_builder import touchpoints_df
from touchcredit.operators import heuristics, journeys, markov, reports, sessions
from touchcredit.operators.ordering import HotUserSplit
from touchcredit.plans.channel_report import ChannelReport
from touchcredit.schemas import TOUCHPOINTS

WIDE = (dt.datetime(2000, 1, 1), dt.datetime(2100, 1, 1))


def as_dict(df, key="channel", value="markov_value"):
    return {r[key]: r[value] for r in df.collect()}


def approx(d, expected, tol=1e-6):
    assert set(d) == set(expected), (d, expected)
    for k, v in expected.items():
        if v is None:
            assert d[k] is None, (k, d[k])
        else:
            assert d[k] == pytest.approx(v, abs=tol), (k, d[k], v)


def test_session_boundaries(spark):
    day = dt.datetime(2025, 1, 1)
    times = ["10:00:30", "10:30:30", "11:01:29", "11:32:29", "11:32:29"]
    rows = []
    for i, t in enumerate(times, start=1):
        ts = dt.datetime.combine(day.date(), dt.time.fromisoformat(t))
        rows.append((i, 1, ts, "a", "cpc", None, "click", None, ts))
    ts = dt.datetime(2025, 1, 1, 11, 33, 0)
    rows.append((6, 2, ts, "a", "cpc", None, "click", None, ts))
    tp = spark.createDataFrame(rows, schema=TOUCHPOINTS)
    for split in (HotUserSplit(enabled=False), HotUserSplit(rows_per_part=1)):
        got = {
            r.event_id: (r.minutes_since_last_click, r.is_new_session)
            for r in sessions.session_starts(tp, split=split).collect()
        }
        assert got == {1: (None, 1), 2: (30, 0), 3: (30, 0), 4: (31, 1), 5: (0, 0), 6: (None, 1)}
        ids = {r.event_id: r.session_id for r in sessions.sessionize(tp, split=split).collect()}
        assert ids == {1: "1-1", 2: "1-1", 3: "1-1", 4: "1-2", 5: "1-2", 6: "2-1"}


F3 = ["a > b > direct($100)", "a > direct($40)", "b", "a > b"]


def test_three_models_without_cycles(spark):
    tp = touchpoints_df(spark, F3)
    seq = journeys.mart_journeys(tp)
    fit = markov.fit_sequenced(seq)
    approx(as_dict(fit.attribution(markov.ACYCLIC)), {"a": 56, "b": 28, "direct": 56})
    approx(as_dict(fit.attribution(markov.EXACT)), {"a": 56, "b": 28, "direct": 56})
    approx(as_dict(heuristics.last_click_attribution(seq), value="last_click_value"), {"direct": 140})
    approx(
        as_dict(heuristics.position_based_attribution(seq), value="multi_touch_value"),
        {"a": 60, "b": 20, "direct": 60},
    )
    approx(as_dict(heuristics.last_non_direct_attribution(seq), value="value"), {"a": 40, "b": 100})
    comparison = reports.channel_status(
        reports.channel_lift(
            reports.markov_vs_last_click(
                fit.attribution(markov.ACYCLIC), heuristics.last_click_values(seq)
            )
        )
    )
    approx(as_dict(comparison, value="lift"), {"a": None, "b": None, "direct": -60})
    assert as_dict(comparison, value="status") == {
        "a": "Undervalued",
        "b": "Undervalued",
        "direct": "Overvalued",
    }


def test_all_users_effects(spark):
    tp = touchpoints_df(spark, F3)
    fit = markov.fit_sequenced(journeys.sequenced_journeys(tp))
    for method in (markov.ACYCLIC, markov.EXACT):
        approx(
            as_dict(fit.effects(method), value="effect"), {"a": 5 / 6, "b": 1 / 2, "direct": 1.0}
        )
        approx(as_dict(fit.attribution(method)), {"a": 50, "b": 30, "direct": 60})


F4 = ["x > a > b > direct($100)", "b > a > direct($100)", "b > a > direct($60)"]


def test_cycle_order_dependence(spark):
    tp = touchpoints_df(spark, F4)
    fit = markov.fit_sequenced(journeys.mart_journeys(tp))
    probs = as_dict(fit.probabilities(markov.ACYCLIC), key="removed", value="probability")
    approx(probs, {None: 13 / 27, "x": 14 / 27, "a": 2 / 9, "b": 2 / 9, "direct": 0.0})
    approx(
        as_dict(fit.attribution(markov.ACYCLIC)), {"x": -10, "a": 70, "b": 70, "direct": 130}
    )
    exact = as_dict(fit.probabilities(markov.EXACT), key="removed", value="probability")
    approx(exact, {None: 1.0, "x": 2 / 3, "a": 2 / 9, "b": 2 / 9, "direct": 0.0})
    approx(as_dict(fit.attribution(markov.EXACT)), {"x": 30, "a": 70, "b": 70, "direct": 90})

    renumbered = touchpoints_df(spark, F4, user_ids=[9, 2, 3])
    fit2 = markov.fit_sequenced(journeys.mart_journeys(renumbered))
    base = as_dict(fit2.probabilities(markov.ACYCLIC), key="removed", value="probability")[None]
    assert base == pytest.approx(20 / 27)
    approx(as_dict(fit2.attribution(markov.EXACT)), {"x": 30, "a": 70, "b": 70, "direct": 90})


def test_self_loop(spark):
    tp = touchpoints_df(spark, ["a > a > direct($1)", "b > direct($1)"])
    fit = markov.fit_sequenced(journeys.mart_journeys(tp))
    acyclic = as_dict(fit.probabilities(markov.ACYCLIC), key="removed", value="probability")
    exact = as_dict(fit.probabilities(markov.EXACT), key="removed", value="probability")
    assert acyclic[None] == pytest.approx(3 / 4)
    assert exact[None] == pytest.approx(1.0)


def test_position_based_edge_cases(spark):
    tp = touchpoints_df(
        spark,
        [
            "direct($10)",
            "a > direct($20)",
            "a > b > b > c > direct($150)",
            "a > direct($30) > direct($50) > c",
            "z > direct($0)",
            "y",
        ],
    )
    seq = journeys.mart_journeys(tp)
    approx(
        as_dict(heuristics.position_based_attribution(seq), value="multi_touch_value"),
        {"a": 90, "b": 20, "c": 30, "direct": 90},
    )
    approx(as_dict(heuristics.last_click_attribution(seq), value="last_click_value"), {"direct": 260})
    weights = heuristics.position_touch_credit(seq).groupBy("user_id").agg(F.sum("weight").alias("w"))
    assert all(r.w == pytest.approx(1.0) for r in weights.collect())


def test_shared_path_outcome(spark):
    tp = touchpoints_df(spark, ["a > b", "a > b($50)"])
    seq = journeys.sequenced_journeys(tp)
    shared = markov.fit_shared_path(seq, journeys.all_model_input(tp))
    approx(as_dict(shared.attribution(markov.ACYCLIC)), {"a": 0.0, "b": 0.0})
    own = markov.fit_sequenced(seq)
    approx(as_dict(own.attribution(markov.EXACT)), {"a": 25, "b": 25})
    labels = journeys.shared_path_outcome(journeys.all_user_paths(tp)).collect()
    assert [(r.path, r.users, r.first_user_id, r.converted) for r in labels] == [
        (["a", "b"], 2, 1, False)
    ]


def test_channel_filter_report(spark):
    tp = touchpoints_df(spark, F3)
    report = ChannelReport(journeys.prepare_model_input(tp))
    try:
        got = {r.channel: r for r in report.compare(["a", "direct"], *WIDE).collect()}
        assert got["a"].markov_value == pytest.approx(70)
        assert got["direct"].markov_value == pytest.approx(70)
        assert got["a"].lift is None and got["a"].status == "Undervalued"
        assert got["direct"].lift == pytest.approx(-50) and got["direct"].status == "Overvalued"

        got = {r.channel: r for r in report.compare(["a", "b"], *WIDE).collect()}
        assert {k: (v.markov_value, v.last_click_value, v.status) for k, v in got.items()} == {
            "a": (0.0, 0.0, "Overvalued"),
            "b": (0.0, 0.0, "Overvalued"),
        }
        got = {r.channel: r for r in report.compare(["direct"], *WIDE).collect()}
        assert got["direct"].markov_value == pytest.approx(140)
        assert got["direct"].lift == pytest.approx(0.0)
        assert got["direct"].status == "Overvalued"
        assert report.compare([], *WIDE).count() == 0
    finally:
        report.close()


def test_formatted_breakdown(spark):
    df = spark.createDataFrame(
        [("a", 1234.5, 10.0, None), ("b", -10.0, 25.0, -60.0), ("c", 1.0, 1.0, 12.34)],
        "channel string, markov_value double, last_click_value double, lift double",
    )
    got = {r.channel: r for r in reports.formatted_breakdown(df).collect()}
    assert got["a"].markov_text == "$1,234.50" and got["a"].lift_text is None
    assert got["b"].markov_text == "$-10.00" and got["b"].lift_text == "-60.0%"
    assert got["c"].lift_text == "12.3%"


def test_first_occurrence_key_orders_and_unpacks(spark):
    rows = [
        ("a", "b", -5, 3),
        ("a", "b", -5, 1),
        ("a", "b", 7, 0),
        ("c", "d", 9_000_000_000_017, 123_456_789_012),
        ("c", "d", 9_000_000_000_017, 123_456_789_013),
    ]
    steps = spark.createDataFrame(rows, "src string, dst string, user_id bigint, step bigint")
    got = {(r.src, r.dst): (r.n, r.first_user_id, r.first_step)
           for r in markov.transition_counts(steps).collect()}
    assert got == {("a", "b"): (3, -5, 1), ("c", "d"): (2, 9_000_000_000_017, 123_456_789_012)}
