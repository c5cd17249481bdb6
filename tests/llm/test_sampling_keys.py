"""The k-th largest sampling key against sorting."""

from __future__ import annotations

import pytest

from touchcredit.llm.importance_sampling import kth_largest_key


@pytest.mark.parametrize("k", [1, 2, 5, 40, 700, 1003, 2000])
def test_kth_largest_key_is_exact(spark, k):
    """Keys far apart, close together and repeated."""
    keys = [i * 0.37 % 11 for i in range(900)] + [2.5] * 50 + [2.5 + i * 1e-12 for i in range(50)] + [-4e6, -90000.5, 7e5]
    frame = spark.createDataFrame([(x,) for x in keys], "sample_key double")
    assert kth_largest_key(frame, k) == sorted(keys, reverse=True)[min(k, len(keys)) - 1]


def test_no_keys(spark):
    assert kth_largest_key(spark.createDataFrame([], "sample_key double"), 3) == float("-inf")
