"""Every job that has reference SQL returns the same rows as DuckDB does."""

from __future__ import annotations

import pytest

from velocast.plans import oracles
from velocast.plans.catalog import JOBS

from .compare import assert_same_rows, duck_rows, spark_rows
from .conftest import duck_connection, scale_dir


@pytest.mark.parametrize("name", oracles.available())
@pytest.mark.parametrize("sf", ["sf0.01"])
def test_job_matches_reference_sql(spark, name, sf):
    data_dir = scale_dir(sf)
    result = JOBS[name](spark, data_dir)
    columns = result.columns
    con = duck_connection(data_dir)
    expected = duck_rows(con, oracles.reference_sql(name), columns)
    assert_same_rows(spark_rows(result, columns), expected)
