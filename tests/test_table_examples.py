"""Test the cell store and flight report plans on small datasets with hand-computed expected results."""

from datetime import date

from millrace.operators.store.cells import compact_versions
from millrace.plans.flights.reports import flight_daily_max_numeric
from millrace.plans.index.documents import index_rebuild_from_store
from millrace.plans.store.scans import store_compaction, store_row_concat
from tests.building import at, make_data_dir, collect_sorted

CELLS = [
    ("1 ", "info", "is_hit", at(0), "Y"),
    ("1 ", "info", "is_hit", at(1), "N"),
    *[("1 ", "info", "is_hit", at(2), "N")] * 2,
    ("1 ", "info", "stage", at(0), ""),
    ("1 ", "info", "DELETE_FLAG", at(0), "true"),
    ("1 ", "cf1", "seq_no", at(0), "a_b"),
    ("2", "info", "DELETE_FLAG", at(0), "TRUE"),
    ("2", "info", "seq_no", at(0), " 2"),
]


def test_row_concat_sorts_values_by_qualifier_byte_order(spark, tmp_path):
    assert collect_sorted(
        store_row_concat(spark, make_data_dir(tmp_path, store_cells=CELLS))
    ) == [
        ("1 ", "cf1", "a_b", 1),
        ("1 ", "info", "true_N_", 3),
        ("2", "info", "TRUE_ 2", 2),
    ]


def test_compaction_writes_latest_versions_to_separate_path_and_is_idempotent(
    spark, tmp_path, written
):
    compacted_df = store_compaction(spark, make_data_dir(tmp_path, store_cells=CELLS))
    actual = collect_sorted(
        compacted_df,
        "row_key",
        "cell_family",
        "qualifier",
        "written_at",
        "cell_value",
        "versions_dropped",
    )
    assert actual == sorted([(*CELLS[3], 2), *[(*cell, 0) for cell in CELLS[4:]]])
    recompacted_df = compact_versions(spark.read.parquet(str(written("compacted"))))
    assert collect_sorted(recompacted_df, "versions_dropped") == [(0,)] * 6
    assert spark.read.parquet(str(tmp_path / "store_cells.parquet")).count() == len(
        CELLS
    )


def test_index_rebuild_includes_all_fields_and_requires_exact_delete_flag_match(
    spark, tmp_path, written
):
    assert collect_sorted(
        index_rebuild_from_store(spark, make_data_dir(tmp_path, store_cells=CELLS))
    ) == [
        (
            "1 ",
            r'{"seq_no":"\\N","is_hit":"N","is_hit2":"\\N","stage":"\\N","DELETE_FLAG":"true"}',
        ),
        ("2", r'{"seq_no":" 2","is_hit":"\\N","is_hit2":"\\N","stage":"\\N"}'),
    ]
    assert spark.read.parquet(str(written("rebuilt-index"))).count() == 2


def test_daily_max_altitude_compares_numerically_and_breaks_ties_by_earliest_report(
    spark, tmp_path
):
    readings = [
        (7, 1, "9000"),
        (7, 3, "35000"),
        (7, 3, "35000"),
        (7, 2, " 035000 "),
        (7, 4, "ground"),
        (7, 5, ""),
    ]
    reports = [
        (flight, at(seconds), "3", "", at(seconds), altitude, *[""] * 6)
        for flight, seconds, altitude in [*readings, (None, -1, " ")]
    ]
    assert collect_sorted(
        flight_daily_max_numeric(spark, make_data_dir(tmp_path, flight_reports=reports))
    ) == [
        (None, date(2025, 3, 8), None, None, 1, 1),
        (7, date(2025, 3, 9), 35000, at(2), 4, 1),
    ]
