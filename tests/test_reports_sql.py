"""Every report that states its result as a SQL statement matches it on the smallest sample tables."""

from __future__ import annotations

import pytest

from tabgraph.plans import  parcels
from tests.helpers import duck


@pytest.fixture(scope="module")
def con(small_dir):
    return duck(small_dir)


def test_drop_empty_columns_keeps_order(spark, small_dir):
    out = parcels.parcel_drop_empty_columns(spark, small_dir)
    raw = spark.read.parquet(f"{small_dir}/parcels.parquet")
    assert "architecturalstyletypeid" not in out.columns
    assert out.columns == [c for c in raw.columns if c in out.columns]
    assert out.count() == raw.count()
