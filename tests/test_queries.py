"""Compare every query that has reference SQL with the result of running that SQL in DuckDB."""

import pytest

from tests.comparing import ROUNDED_MEAN_COLUMNS, assert_same_rows, run_sql
from tripmart.queries.catalog import all_queries
from tripmart.queries.expected import expected_sql, has_expected_sql
from tripmart.session import run_in_parallel

QUERIES = all_queries()
QUERIES_WITH_EXPECTED_SQL = [name for name in QUERIES if has_expected_sql(name)]


@pytest.mark.parametrize("name", QUERIES_WITH_EXPECTED_SQL)
def test_query_matches_reference_sql(spark, name, small_dir, awkward_dir, empty_dir):
    def assert_matches_reference(data_dir):
        try:
            assert_same_rows(
                QUERIES[name](spark, data_dir),
                run_sql(data_dir, expected_sql(name)),
                ROUNDED_MEAN_COLUMNS.get(name, ()),
            )
        except Exception as exc:
            exc.add_note(f"On the tables in {data_dir}")
            raise

    run_in_parallel(
        spark, assert_matches_reference, [small_dir, awkward_dir, empty_dir]
    )
