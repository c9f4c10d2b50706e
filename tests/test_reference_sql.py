"""Each job with reference SQL gives the same rows as that SQL run in DuckDB."""

from __future__ import annotations

import pytest

from epistrata.plans import jobs
from epistrata.sql import available, reference_sql

from .compare import duck, same_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", available())
def test_job_matches_reference_sql(spark, data_root, folder, name):
    tables = f"{data_root}/{folder}"
    spark_df = getattr(jobs, name)(spark, tables)
    expected = duck(tables).sql(reference_sql(name))
    assert list(expected.columns) == spark_df.columns
    problem = same_rows([tuple(r) for r in spark_df.collect()], expected.fetchall())
    assert problem is None, problem
