"""Jobs against their DuckDB reference SQL, row for row."""

from __future__ import annotations

import os

import pytest

from compare import diff, duckdb_rows
from velomart import jobs
from velomart.plans.oracle import ORACLE_SQL


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_reference_sql(spark, data_dir, folder, name):
    root = f"{data_dir}/{folder}"
    if not os.path.isdir(root):
        pytest.skip(f"no {folder} tables")
    if not hasattr(jobs, name):
        pytest.skip(f"{name} needs delivered files; its equality with the batch job is tested with the entry points")
    cols, expected = duckdb_rows(root, ORACLE_SQL[name])
    df = getattr(jobs, name)(spark, root)
    assert df.columns == cols
    assert diff([tuple(r) for r in df.collect()], expected) == []
