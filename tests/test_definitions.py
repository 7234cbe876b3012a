"""Tests that every built-in plan with reference SQL returns the same rows as that SQL."""

import pytest

from barwright.plans.catalog import discover_plans
from tests.support import assert_same_rows, run_reference_sql

PLANS_WITH_SQL = {name: plan for name, plan in discover_plans().items() if plan.sql}


def check(spark, data_dir: str, name: str) -> None:
    expected = run_reference_sql(data_dir, PLANS_WITH_SQL[name].sql)
    assert expected.num_rows > 0
    assert_same_rows(PLANS_WITH_SQL[name].run(spark, data_dir), expected)


@pytest.mark.parametrize("name", PLANS_WITH_SQL)
def test_plan_matches_sql_on_sample_data(spark, sample_dir, name):
    check(spark, sample_dir, name)


@pytest.mark.parametrize("name", PLANS_WITH_SQL)
def test_plan_matches_sql_on_edge_cases_with_small_slices(
    spark, odd_dir, small_slices, name
):
    check(spark, odd_dir, name)


@pytest.mark.parametrize("name", discover_plans())
def test_plan_returns_no_rows_for_empty_tables(spark, empty_dir, name):
    assert discover_plans()[name].run(spark, empty_dir).collect() == []
