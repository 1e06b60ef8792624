"""Each entry-point job against the SQL statement of its result."""

from __future__ import annotations

import os

import duckdb
import pytest

from shapetally import expected_sql, jobs
from tests.sql_compare import canonical, diff, duckdb_rows

FOLDERS = ["sf0.001", "sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(expected_sql.BY_JOB))
def test_job_matches_sql(spark, data_dir, folder, name):
    source_dir = os.path.join(data_dir, folder)
    if not os.path.isdir(source_dir):
        pytest.skip(f"no {folder} tables")
    want_sql = expected_sql.BY_JOB[name]
    try:
        sql_rows = duckdb_rows(source_dir, want_sql)
    except duckdb.Error as exc:
        # The statement fails only where the job must fail too: a counted
        # shape key with two different counts.
        assert "conflicting values" in str(exc)
        with pytest.raises(Exception, match="conflicting values"):
            getattr(jobs, name)(spark, source_dir).collect()
        return
    got = getattr(jobs, name)(spark, source_dir)
    spark_rows = [tuple(r) for r in got.collect()]
    assert canonical(spark_rows) == canonical(sql_rows), diff(spark_rows, sql_rows)
