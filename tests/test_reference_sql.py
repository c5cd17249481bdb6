"""Each job against its reference SQL, on the sf0.01 tables."""

from __future__ import annotations

import os

import pytest

from compare import assert_same, duck_result, spark_result
from touchcredit import jobs
from touchcredit.operators.sql import reference_names, reference_sql


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.01")


# The day-by-day merge takes minutes on these tables; tests/test_streaming.py
# checks it against the batch mart on a log built for the test.
SLOW = {"daily_incremental_mart"}


@pytest.mark.parametrize("name", [n for n in reference_names() if n not in SLOW])
def test_job_matches_reference_sql(spark, tables, name):
    got = spark_result(getattr(jobs, name)(spark, tables))
    expected = duck_result(tables, reference_sql(name))
    assert_same(got, expected)
