"""Credit per touch and its confidence, against plain Python over made-up journeys."""

from __future__ import annotations

import math
import random
import statistics
from collections import defaultdict

import pytest

from journeys_builder import touchpoints_df
from touchcredit.operators import confidence, credit_ledger, heuristics, journeys, markov
from touchcredit.operators.ordering import HotUserSplit

CHANNELS = ["a", "b", "direct", "(null)", "(start)"]


def made_up_journeys(seed, users):
    rng = random.Random(seed)

    def touch():
        return rng.choice(CHANNELS) + rng.choice(["", "", f"(${rng.randint(0, 90)})"])

    return [" > ".join(touch() for _ in range(rng.randint(1, 7))) for _ in range(users)]


@pytest.mark.parametrize("rows_per_part", [3, 20_000])
def test_credits_add_up_to_each_conversion(spark, rows_per_part):
    log = touchpoints_df(spark, made_up_journeys(4, 40))
    effects = {channel: 0.1 * (k + 1) for k, channel in enumerate(CHANNELS)}
    table = spark.createDataFrame(list(effects.items()), "channel string, effect double")
    got = {r.event_id: (r.conversion_id, r.credit) for r in credit_ledger.credit_ledger(log, table, HotUserSplit(rows_per_part)).collect()}

    expected, waiting = {}, defaultdict(list)
    for touch in sorted(log.collect(), key=lambda r: (r.user_id, r.event_time, r.event_id)):
        waiting[touch.user_id].append(touch)
        if touch.interaction == "conversion":
            led = waiting.pop(touch.user_id)
            total = sum(effects[t.source] for t in led)
            expected |= {t.event_id: (touch.event_id, touch.conversion_value * effects[t.source] / total) for t in led}
    assert got.keys() == expected.keys() and len(got) > 50
    for event_id, (conversion_id, credit) in expected.items():
        assert got[event_id] == (conversion_id, pytest.approx(credit))


def shares(spark, given, users):
    """Shares of both models over chosen users, each model fitted by itself."""
    log = touchpoints_df(spark, [given[u] for u in users], user_ids=users)
    rows = journeys.all_model_input(log)
    values = markov.fit_sequenced(journeys.mart_journeys(log), rows).attribution(markov.EXACT).collect()
    out = []
    for pairs in (values, heuristics.last_click_values(rows).collect()):
        total = sum(value for _, value in pairs)
        out.append(defaultdict(float, {channel: value / total for channel, value in pairs}))
    return out


def test_errors_equal_fits_without_each_group(spark):
    given = dict(enumerate(made_up_journeys(9, 24)))
    log = touchpoints_df(spark, list(given.values()), user_ids=list(given))
    got = confidence.attribution_confidence(journeys.mart_journeys(log), groups=3).collect()

    whole = shares(spark, given, list(given))
    left_out = [shares(spark, given, [u for u in given if u % 3 != group]) for group in range(3)]
    assert {r.channel for r in got} == set(whole[0])
    for r in got:
        gaps = [m[r.channel] - c[r.channel] for m, c in left_out]
        markov_shares = [m[r.channel] for m, _ in left_out]
        assert (r.markov_share, r.last_click_share) == pytest.approx((whole[0][r.channel], whole[1][r.channel]))
        assert r.gap == pytest.approx(r.markov_share - r.last_click_share)
        assert r.markov_error == pytest.approx(math.sqrt(2 * statistics.pvariance(markov_shares)), abs=1e-9)
        assert r.gap_error == pytest.approx(math.sqrt(2 * statistics.pvariance(gaps)), abs=1e-9)
    single = confidence.attribution_confidence(journeys.mart_journeys(log), groups=1).collect()
    assert all(r.gap_error is None and r.markov_error is None for r in single) and len(single) == len(got)
