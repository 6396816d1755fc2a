"""Each query with expected-result SQL gives the same rows as that SQL run in DuckDB."""

from __future__ import annotations

import os

import pytest

import comparing
from salesdeck import jobs

NAMES = sorted(p.stem for p in comparing.SQL_DIR.glob("*.sql"))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_expected_sql(spark, data_root, name, folder):
    """``odd`` holds nulls, repeated rows and repeated keys in every table."""
    source_dir = os.path.join(data_root, folder)
    if not os.path.isdir(source_dir):
        pytest.skip(f"{folder} is not in the test data")
    result = comparing.spark_rows(getattr(jobs, name)(spark, source_dir))
    expected = comparing.duckdb_rows(source_dir, comparing.expected_sql(name))
    only_spark, only_sql = comparing.diff(result, expected)
    assert not only_spark and not only_sql, (list(only_spark.items())[:3], list(only_sql.items())[:3])
