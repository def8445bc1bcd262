"""Tests that every plan with an equivalent SQL query returns exactly the same result as that query."""

import pytest

from millrace.plans.catalog import all_plans
from millrace.plans.equivalent_sql import equivalent_sql, sql_file
from tests.building import make_data_dir, random_change_log
from tests.comparing import assert_same_result, run_sql

PLANS = {name: plan for name, plan in all_plans().items() if sql_file(plan).exists()}


def check(spark, plan_name, data_dir):
    assert_same_result(
        PLANS[plan_name](spark, data_dir),
        run_sql(equivalent_sql(PLANS[plan_name]), data_dir),
    )


@pytest.mark.parametrize("name", PLANS)
def test_plan_matches_sql_on_small_tables(spark, small_tables, name):
    check(spark, name, small_tables)


@pytest.mark.parametrize(
    "name",
    [
        "cdc_before_image_check",
        "cdc_cell_history",
        "cdc_hot_keys",
        "cdc_log_compaction",
        "cdc_order_audit",
        "cdc_rekeyed_snapshot",
        "cdc_revived_snapshot",
        "cdc_sequence_audit",
        "index_bulk_export",
        "index_net_actions",
    ],
)
def test_plan_matches_sql_on_dirty_log_with_hot_key_splitting(
    spark, tmp_path, eager_splitting, name
):
    check(spark, name, make_data_dir(tmp_path, change_log=random_change_log(seed=1)))
