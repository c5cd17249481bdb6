"""Comparisons of several models against each model computed on its own."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from touchcredit import jobs
from touchcredit.sources.tables import read_ad_spend


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def comparison(spark, tables):
    return {r["channel"]: r.asDict() for r in jobs.model_comparison_all(spark, tables).collect()}


def by_channel(df, column):
    return {r["channel"]: r[column] for r in df.collect()}


def test_each_model_equals_its_own_query(spark, tables, comparison):
    alone = {
        "last_click_value": by_channel(jobs.last_click_attribution(spark, tables), "last_click_value"),
        "last_non_direct_value": by_channel(jobs.last_non_direct_attribution(spark, tables), "value"),
        "position_based_value": by_channel(jobs.position_based_attribution(spark, tables), "multi_touch_value"),
        "markov_value": by_channel(jobs.markov_attribution(spark, tables), "markov_value"),
        "markov_exact_value": by_channel(jobs.markov_attribution_exact(spark, tables), "markov_value"),
    }
    assert set(comparison) == set().union(*alone.values())
    for column, values in alone.items():
        for channel, row in comparison.items():
            assert row[column] == pytest.approx(values.get(channel, 0.0), abs=1e-6), (column, channel)


def test_reports_follow_from_the_comparison(spark, tables, comparison):
    long = {(r["channel"], r["model"]): r["revenue"] for r in jobs.comparison_long(spark, tables).collect()}
    spend = read_ad_spend(spark, tables).distinct().where("campaign_name IS NOT NULL")
    spent = dict(map(tuple, spend.groupBy(F.lower("platform")).agg(F.sum("cost")).collect()))
    returns = {r["channel"]: r for r in jobs.return_on_ad_spend(spark, tables).collect()}
    (summary,) = jobs.attribution_summary(spark, tables).collect()

    assert len(long) == 2 * len(comparison) == 2 * summary["channels"]
    assert summary["total_attributed_revenue"] == pytest.approx(sum(r["markov_value"] for r in comparison.values()))
    assert set(returns) == set(comparison) | set(spent)
    for channel, row in comparison.items():
        assert long[channel, "Markov Value"] == pytest.approx(row["markov_value"], abs=1e-6)
        assert long[channel, "Last Click Value"] == pytest.approx(row["last_click_value"], abs=1e-6)
    for channel, row in returns.items():
        cost, value = spent.get(channel, 0.0), comparison.get(channel, {}).get("markov_value", 0.0)
        assert row["spend"] == pytest.approx(cost)
        assert row["markov_roas"] == (pytest.approx(value / cost, abs=1e-6) if cost > 0 else None)
