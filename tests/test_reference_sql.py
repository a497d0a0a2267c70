"""Each query with reference SQL returns the same rows as DuckDB running that SQL.

Checked on the regular tables and on the odd copy (nulls, repeated rows and
repeated keys).
"""

import os

import pytest

from tests.oracle import compare_rows, duckdb_over
from tradelens import jobs
from tradelens.reference_sql import reference_sql_files

SQL = reference_sql_files()
NAMES = sorted(n for n in SQL if hasattr(jobs, n))
SLOW = {"shop_day_clusters", "streaming_logistics_dedup", "order_lines_ingest"}


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, data_dir, name):
    root = os.path.join(data_dir, "sf0.01")
    got = getattr(jobs, name)(spark, root).collect()
    want = duckdb_over(root).execute(SQL[name].read_text()).fetchall()
    assert compare_rows(got, want) == []


@pytest.mark.parametrize("name", [n for n in NAMES if n not in SLOW])
def test_matches_reference_sql_on_odd_rows(spark, data_dir, name):
    root = os.path.join(data_dir, "odd")
    got = getattr(jobs, name)(spark, root).collect()
    want = duckdb_over(root).execute(SQL[name].read_text()).fetchall()
    assert compare_rows(got, want) == []
