"""Stored layers: versions replace earlier output for readers, SQL sees them."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from journeys_builder import touchpoints_df
from touchcredit.jobs import markov_vs_last_click, scan_mart
from touchcredit.plans.layers import LAYER_NAMES, MART, publish_layers, stored_mart
from touchcredit.plans.store import LayerStore


def test_publish_layers_registers_sql_views(spark, small_tables):
    counts = {r.layer: r.row_count for r in publish_layers(spark, small_tables).collect()}
    assert set(counts) == set(LAYER_NAMES)
    for name in LAYER_NAMES:
        assert spark.sql(f"SELECT COUNT(*) AS n FROM {name}").first().n == counts[name]
    assert counts["fct_attributed_conversions"] <= counts["int_user_sessions"]
    mart = stored_mart(spark, small_tables)
    assert mart.count() == counts["fct_attributed_conversions"]


def test_new_version_replaces_old_for_readers(spark, small_tables, scratch_dir):
    store = LayerStore(spark, small_tables, root=scratch_dir)
    store.write(spark.createDataFrame([(1,)], "x int"), "demo")
    store.write(spark.createDataFrame([(2,), (3,)], "x int"), "demo")
    assert sorted(r.x for r in store.read("demo").collect()) == [2, 3]
    assert len(store.versions("demo")) == 2
    with pytest.raises(FileNotFoundError):
        store.read("never_written")


def test_mart_is_built_again_only_when_the_log_changes(spark, tmp_path):
    """The log is made up for the test; its second version has one more converting user."""
    log = tmp_path / "touchpoints.parquet"
    touchpoints_df(spark, ["a > b($10)", "a"]).coalesce(1).write.parquet(str(log))
    store = LayerStore(spark, str(tmp_path))
    assert scan_mart(spark, str(tmp_path)).count() == 2
    assert scan_mart(spark, str(tmp_path)).count() == 2 and len(store.versions(MART)) == 1
    touchpoints_df(spark, ["c($5)"], first_user=9).withColumn("event_id", F.lit(90).cast("bigint")).write.mode("append").parquet(str(log))
    spark.catalog.refreshByPath(str(log))
    assert scan_mart(spark, str(tmp_path)).count() == 3 and len(store.versions(MART)) == 2
    values = {r.channel: r.last_click_value for r in markov_vs_last_click(spark, str(tmp_path)).collect()}
    assert values == {"a": 0.0, "b": 10.0, "c": 5.0} and len(store.versions(MART)) == 2
