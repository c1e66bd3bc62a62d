"""Spark plans against reference SQL run in DuckDB over the same tables."""

import pytest

from changeflow.jobs import products, travel
from changeflow.plans.sql import all_sql
from tests.compare import assert_same

JOBS = {**{n: getattr(products, n) for n in dir(products) if not n.startswith("_")},
        **{n: getattr(travel, n) for n in dir(travel) if not n.startswith("_")}}


@pytest.mark.parametrize("name", sorted(all_sql()))
def test_matches_reference_sql(spark, sf001, name):
    n = assert_same(JOBS[name](spark, sf001), all_sql()[name], sf001)
    assert n > 0
