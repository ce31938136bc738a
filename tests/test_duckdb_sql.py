"""Every job with DuckDB SQL returns the rows the SQL states, on the
small tables and on the copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from terroir import jobs
from terroir.plans.duckdb_sql import BY_JOB
from tests.conftest import assert_same_rows, data_dir, duck


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(BY_JOB))
def test_job_matches_duckdb_sql(spark, name, folder):
    tables_dir = data_dir(folder)
    df = getattr(jobs, name)(spark, tables_dir)
    got = df.collect()
    con = duck(tables_dir)
    expected = con.execute(BY_JOB[name]).fetchall()
    ref_cols = [d[0] for d in con.description]
    assert df.columns == ref_cols, f"columns differ: {df.columns} vs {ref_cols}"
    assert_same_rows(got, expected, df.columns)
