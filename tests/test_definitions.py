"""Check that jobs with exact results match their SQL definitions."""

import pytest

from tests.support import TABLE_JOBS, assert_same_table, run_sql
from tillbook.definitions import has_sql_definition, load_sql_definition

EXACT_JOBS = [name for name in TABLE_JOBS if has_sql_definition(name)]
OTHER_JOBS = [name for name in TABLE_JOBS if not has_sql_definition(name)]


@pytest.mark.parametrize("name", OTHER_JOBS)
def test_jobs_without_sql_definition_return_no_rows_for_empty_tables(
    spark, empty_tables, name
):
    assert TABLE_JOBS[name](spark, empty_tables).collect() == []


def test_completeness_pivot_matches_pivoted_long_format_report(spark, awkward_tables):
    pivot_sql = f"PIVOT ({load_sql_definition('report_completeness')}) ON sale_date USING first(reported)"
    result_df = TABLE_JOBS["completeness_pivot"](spark, awkward_tables)
    assert_same_table(result_df.toArrow(), run_sql(pivot_sql, awkward_tables))
