"""Every query with reference SQL returns what DuckDB computes over the same tables."""

import os

import pytest

from tests import oracle
from tests.jobs import job

SQL = oracle.reference_sql()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, data_dir, name, scale):
    root = os.path.join(data_dir, scale)
    got = [tuple(r) for r in job(name)(spark, root).collect()]
    want = oracle.run_duckdb(SQL[name], root)
    assert oracle.diff(got, want) == []
