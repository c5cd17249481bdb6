"""Validation side outputs: copies report and quarantine reasons, on the odd tables."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from touchcredit.operators import cleaning
from touchcredit.sources.tables import read_ad_spend, read_touchpoints


def test_touch_validation_partitions_every_event_id(spark, data_root):
    touchpoints = read_touchpoints(spark, os.path.join(data_root, "odd"))
    result = cleaning.validate_touchpoints(touchpoints)
    valid = result.valid.select("event_id").collect()
    quarantined = result.quarantine.select("event_id", "reason").collect()
    ids = {r.event_id for r in valid} | {r.event_id for r in quarantined}
    assert len(valid) + len(quarantined) == len(ids)
    distinct = touchpoints.select("event_id").distinct().count()
    assert len(ids) == distinct
    report = result.report.first()
    assert report.input_rows == touchpoints.count()
    assert report.copies_dropped == report.input_rows - distinct
    assert {r.reason for r in quarantined} <= {"null_user", "null_time", "bad_interaction"}
    first_rule = (
        result.quarantine.where(
            (F.col("reason") != "null_user") & F.col("user_id").isNull()
        ).count()
    )
    assert first_rule == 0


def test_spend_validation_reasons(spark, data_root):
    spend = read_ad_spend(spark, os.path.join(data_root, "odd"))
    result = cleaning.validate_ad_spend(spend)
    lines = spend.distinct().count()
    assert result.valid.count() + result.quarantine.count() == lines
    for r in result.quarantine.collect():
        if r.campaign_name is None:
            assert r.reason == "null_campaign"
        else:
            assert r.cost is None and r.reason == "null_cost"
    assert result.valid.where(F.col("campaign_name").isNull() | F.col("cost").isNull()).count() == 0
