"""Check that each report with a companion `.sql` file matches DuckDB's result for that query."""

from pathlib import Path

import pytest

from tests.support import assert_matches_sql
from tidemill.llm import queries

SQL_FILES = sorted(Path(queries.__file__).parent.glob("*.sql"))


@pytest.mark.parametrize("sql_file", SQL_FILES, ids=lambda path: path.stem)
def test_report_matches_reference_sql(spark, data_dir, sql_file):
    assert_matches_sql(
        getattr(queries, sql_file.stem)(spark, data_dir),
        sql_file.read_text(encoding="utf-8"),
        data_dir,
    )
