"""Every job with a ``.sql`` statement returns exactly the rows DuckDB does."""

from __future__ import annotations

import pytest

from folio.plans import jobs
from folio.plans.query_sql import sql_statements

from .helpers import bag, duckdb_rows, spark_rows

STATEMENTS = sql_statements()


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_sql(spark, request, name, folder):
    source = request.getfixturevalue(folder)
    columns, expected = duckdb_rows(source, STATEMENTS[name])
    df = getattr(jobs, name)(spark, source)
    assert sorted(df.columns) == sorted(columns)
    got = spark_rows(df, columns)
    assert bag(got) == bag(expected)
