"""Check each query that has a `.sql` file next to its module against DuckDB's result for that file."""

from pathlib import Path

import pytest

from tests.support import assert_matches_sql
from tidemill import plans
from tidemill.plans.catalog import discover_named_queries

SQL_FILES = sorted(Path(plans.__file__).parent.glob("*/*.sql"))


@pytest.mark.parametrize("sql_file", SQL_FILES, ids=lambda path: path.stem)
def test_query_matches_reference_sql(spark, data_dir, sql_file):
    assert_matches_sql(
        discover_named_queries()[sql_file.stem](spark, data_dir),
        sql_file.read_text(encoding="utf-8"),
        data_dir,
    )
