"""Tests that physical plans scale to large inputs: shuffle counts, predicate pushdown and column pruning."""

import re

import pytest

from millrace.jobs.summaries import CHANGE_BATCHES
from millrace.operators.cdc.changes import get_valid_changes
from millrace.operators.cdc.profiles import compute_capture_lag, find_hot_keys
from millrace.operators.cdc.snapshots import snapshot
from millrace.operators.index.documents import apply_actions, build_index_actions
from millrace.operators.metrics.events import decode_metric_events
from millrace.operators.metrics.stats import estimate_quantiles
from millrace.plans.archive.rows import orc_nested_scan
from millrace.plans.cdc.snapshots import cdc_full_row_changelog
from millrace.plans.store.scans import store_range_scan
from millrace.plans.times.columns import time_format
from millrace.sources.parquet import read_table

# One plan node runs the fast-path parse; another runs the fallback parse for payloads that fail the fast path.
SINGLE_DECODE_COUNTS = [1, 1]


def count_from_json_calls(plan):
    return [
        node.count("from_json(") for node in plan.splitlines() if "from_json(" in node
    ]


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode=mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "table, build",
    [
        ("change_log", lambda log_df: snapshot(get_valid_changes(log_df))),
        (
            "change_log",
            lambda log_df: apply_actions(
                build_index_actions(get_valid_changes(log_df))
            ),
        ),
        ("change_log", lambda log_df: compute_capture_lag(get_valid_changes(log_df))),
        ("metric_log", lambda log_df: estimate_quantiles(decode_metric_events(log_df))),
    ],
    ids=["snapshot", "index", "lag", "quantiles"],
)
def test_payloads_are_parsed_once_and_partially_aggregated_before_single_shuffle(
    spark, small_tables, plan_of, table, build
):
    plan = plan_of(build(read_table(spark, small_tables, table)))
    assert count_from_json_calls(plan) == SINGLE_DECODE_COUNTS
    assert plan.count("Exchange") == 1 and plan.index("partial_") > plan.index(
        "Exchange"
    )
    assert not re.search("Python|Pandas|Arrow", plan)


def test_hot_keys_and_totals_share_single_log_scan(spark, small_tables, plan_of):
    hot_keys_df = find_hot_keys(
        get_valid_changes(read_table(spark, small_tables, "change_log"))
    )
    hot_keys_df.collect()
    assert (
        count_from_json_calls(plan_of(hot_keys_df).partition("== Initial Plan ==")[0])
        == SINGLE_DECODE_COUNTS
    )


def test_key_range_filter_is_pushed_down_to_file_scan(spark, small_tables, plan_of):
    pushed_filters = re.search(
        r"PushedFilters: (.*)",
        plan_of(store_range_scan(spark, small_tables), "formatted"),
    )[1]
    assert all(
        predicate in pushed_filters
        for predicate in (
            "EqualTo(cell_family,cf1)",
            "GreaterThanOrEqual(row_key,100)",
            "LessThan(row_key,107)",
        )
    )


def test_scans_prune_unused_columns(spark, small_tables, plan_of):
    assert "payload" not in plan_of(time_format(spark, small_tables), "formatted")
    assert "remark" not in plan_of(orc_nested_scan(spark, small_tables), "formatted")


def test_full_row_changelog_uses_single_shuffle_and_no_python_udfs(
    spark, small_tables, plan_of
):
    plan = plan_of(cdc_full_row_changelog(spark, small_tables))
    assert plan.count("Exchange") == 1 and not re.search("Python|Pandas|Arrow", plan)


def test_change_batch_summary_uses_single_shuffle(spark, small_tables, plan_of):
    partials_df = CHANGE_BATCHES.parts(read_table(spark, small_tables, "change_log"))
    assert (
        plan_of(CHANGE_BATCHES.finish(CHANGE_BATCHES.merge(partials_df))).count(
            "Exchange"
        )
        == 1
    )
