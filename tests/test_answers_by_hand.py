"""Tests comparing queries on three small instances with hand-computed results. The malformed JSON is synthetic."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from shelfscan.queries.catalogue import catalogue
from tests.comparing import collect_sorted_tuples
from tests.instances import NAN, mapping_lines, write_instance

LATE = datetime(2025, 8, 1, 23, 59)
EARLY = datetime(2025, 8, 3, 0, 1)
FIRST_DAY = date(2025, 8, 1)
WRONG_NAME = "Wrong POG Name Mapping"
WRONG_SECTION = "Same POG Name but Different Section"
ADDITIONAL = "Target Has Additional Section (Source Does Not)"
HIGHER = "Target Has Higher POG% Than Source"


def rows(column_names: str, *values: tuple) -> list[dict]:
    return [dict(zip(column_names.split(), row)) for row in values]


SHELF_TABLES = {
    "master_data": rows(
        "id kind name",
        (1, "store", "North"),
        (1, "category", "Dairy"),
        (2, "category", "Drinks"),
    ),
    "planograms": rows(
        "id category_id sections",
        (
            1,
            1,
            rows(
                "id products",
                (1, [{"action": "non-ADDITIONAL"}]),
                (2, [{"merch_method": "addition"}]),
            ),
        ),
        (2, 2),
        (3, 9),
    ),
    "store_planograms": rows(
        "id planogram_id store_id", (1, 1, 1), (2, 2, 2), (3, 99, None)
    ),
    "scans": rows(
        "id store_id selected_category_id active_realogram_id status has_report created_at provided_values",
        (1, 1, 1, 1, "done", True, LATE, '{"_raw_data": {}}'),
        (2, 1, 1, 2, "done", True, LATE, "{}"),
        (3, 2, 2, 3, "done", True, EARLY, '{"_raw_data": null}'),
        (4, 2, None, 4, "done", True, None, " null "),
        (5, None, 1, 1, "Done", True, datetime(2025, 8, 9), "[{}]"),
    ),
    "realogram_bays": rows("realogram_id bay_id", (1, 1), (1, 2), (2, None), (3, 1)),
    "compliance_reports": rows(
        "id realogram_id section_id section_name store_planogram_id planogram_id compliance_rate compliance_rates",
        (
            11,
            1,
            1,
            "Top",
            1,
            2,
            50,
            '{"correct": 6, "wandering": 1, "missing": 3, "empty": 1}',
        ),
        (12, 1, 1, "Top", 1, None, 60, '{"missing": "4"}'),
        (21, 2, 1, "top", 1, 1, None, '{"missing": 2.5}'),
        (22, 2, 2, "Low", 1, 1, 70, '{"missing": 3.0, "empty": 2}'),
        (23, 2, 1, "top", 2, 1, 80, '{"missing":'),
        (31, 3, 1, None, 2, 1, 90, '{"correct": 1, "missing": 1}'),
        (32, 3, None, None, 3, 99),
        (41, 4, 1, "Top", 8, 99, 0, '{"missing": 100}'),
    ),
    "majority_logs": rows(
        "id store_planogram_id scan_created_date log_data",
        (1, 1, FIRST_DAY, '{"1": {"map_by": "vote"}, "2": {"map_by": 7}}'),
        (2, 1, FIRST_DAY, '{"1": {"map_by": "Vote"}}'),
        (0, 1, None, '{"1": {"map_by": null}, "5": {"map_by": "hand"}}'),
        (4, None, None, '{"3": {"map_by": "lost"}}'),
    ),
    "scan_files": rows(
        "scan_id file_id file_type",
        *[
            (1, 2, "b"),
            (1, 2, "B"),
            (1, 2),
            (1, 1),
            (2, 3, "image"),
            (3, 1, "x"),
            (9, 1),
            (None, 7),
            (1, None),
        ],
    ),
    "image_files": rows("file_id content", (1, b""), (3, None)),
    "daily_compliance": rows(
        "store_planogram_id compliance_date pre_compliance post_compliance pre_osa",
        *[
            (1, FIRST_DAY, 10, 20),
            (1, FIRST_DAY, 10, 20),
            (1, FIRST_DAY, 30, NAN),
            (1, date(2025, 8, 7), 50, None, 5),
        ],
        *[
            (1, date(2025, 8, 8), None, 40),
            (2, date(2025, 9, 30), 9, 9),
            (3, FIRST_DAY, 1),
            (1, None, 1),
            (None, FIRST_DAY, 1),
        ],
    ),
}

SHELF_EXPECTED = {
    "broken_references": [
        ("scans.store_id", 5, 1, 2, 1),
        ("scans.selected_category_id", 5, 1, 0, 0),
        ("scans.active_realogram_id", 5, 0, 1, 1),
        ("planograms.category_id", 3, 0, 1, 1),
        ("compliance_reports.realogram_id", 8, 0, 1, 1),
        ("compliance_reports.store_planogram_id", 8, 0, 1, 1),
        ("compliance_reports.planogram_id", 8, 1, 2, 1),
        ("daily_compliance.store_planogram_id", 9, 1, 0, 0),
        ("majority_logs.store_planogram_id", 4, 1, 0, 0),
        ("store_planograms.planogram_id", 3, 0, 1, 1),
        ("scan_files.scan_id", 9, 1, 1, 1),
        ("scan_files.file_id", 9, 1, 4, 2),
    ],
    "newest_scans_per_store_day": [
        (1, FIRST_DAY, 1, 2, LATE, 2),
        (1, FIRST_DAY, 2, 1, LATE, 2),
        (2, date(2025, 8, 3), 1, 3, EARLY, 1),
    ],
    "scan_sections": [
        (1, 1, "Top", True, 2),
        (2, 1, "top", True, 1),
        (2, 1, "top", False, 1),
        (2, 2, "Low", False, 1),
        (3, 1, None, False, 1),
        (3, None, None, False, 1),
        (4, None, None, False, 0),
        (5, 1, "Top", True, 2),
    ],
    "scan_categories": [
        *(
            (*ids, "Dairy", "Dairy")
            for ids in [(1, 11), (1, 12), (2, 21), (2, 22), (5, 11), (5, 12)]
        ),
        (2, 23, "Dairy", "Drinks"),
        (3, 31, "Drinks", "Drinks"),
        (3, 32, "Drinks", None),
        (4, None, None, None),
    ],
    "category_mismatches": [("Dairy", "Drinks", 1, 1, 3, 1 / 3)],
    "map_by_from_history": [
        (1, 1, 2, "Vote", False, 2, 2),
        (2, 1, 1, "7", False, 1, 1),
        (5, 1, 0, "hand", True, 1, 1),
        *((*ids, None, None, False, 0, 0) for ids in [(2, 2), (3, 2), (3, 3)]),
    ],
    "scan_file_lists": [
        (1, [(1, None), (2, "B")], 2),
        (2, [(3, "image")], 1),
        (3, [(1, "x")], 1),
        (4, [], 0),
        (5, [], 0),
    ],
    "copy_eligibility": [
        (1, 2, 1, "raw_data", None, None),
        (2, 1, 0, "top_level", "no_files", "invalid_raw_data"),
        (3, 1, 1, None, "invalid_raw_data", "invalid_raw_data"),
        (4, 0, 0, None, "no_payload", "no_payload"),
        (5, 0, 0, None, "invalid_payload", "invalid_payload"),
    ],
    "store_compliance_scorecard": [
        (1, FIRST_DAY, "North", 4, 1, 30.0, 30.0, 5.0, None, 1),
        (2, date(2025, 9, 1), None, 1, 1, 9.0, 9.0, None, None, 0),
    ],
    "compliance_trend": [
        (1, FIRST_DAY, 20.0, 20.0, 20.0, 1, None, None),
        (1, date(2025, 8, 7), 50.0, None, 35.0, 2, FIRST_DAY, 20.0),
        (1, date(2025, 8, 8), None, 40.0, 50.0, 1, FIRST_DAY, 20.0),
        (2, date(2025, 9, 30), 9.0, 9.0, 9.0, 1, None, None),
        (3, FIRST_DAY, 1.0, None, 1.0, 1, None, None),
    ],
    "category_shelf_totals": [
        ("store", 1, 1, 2, 5, 6, 1, 6, 3, 6 / 13),
        ("category", 1, None, 2, 5, 6, 1, 6, 3, 6 / 13),
        ("store", 2, 2, 1, 2, 1, 0, 1, 0, 0.5),
        ("category", 2, None, 1, 2, 1, 0, 1, 0, 0.5),
        ("all", None, None, 3, 7, 7, 1, 7, 3, 7 / 15),
    ],
    "out_of_stock_hotspots": [
        (1, 1, 1, 1, 3, 1, 3),
        (1, 2, 1, 2, 3, 2, 1),
        (2, 1, 2, 1, 1, 0, 1),
    ],
    "shelf_latest_state": [
        (1, 1, 2, LATE, 21, None, None, 2),
        (1, 2, 2, LATE, 22, 70.0, 3, 2),
        (2, 1, 3, EARLY, 31, 90.0, 1, 0),
    ],
}

CALL_COLUMNS = "stage item_id attempt ok error batch"
RUN_INPUT_TABLES = {
    "scans": rows(
        "id provided_values",
        *((key, "{}" if key == 2 else '{"_raw_data": {}}') for key in range(1, 13)),
    ),
    "scan_files": rows(
        "scan_id file_id", (3, 1), *((key, key) for key in range(1, 13))
    ),
    "image_files": rows("file_id content", *((key, b"xx") for key in range(1, 12))),
    "copy_runs": rows(
        "run_id started_at copy_mode target_store_id scan_ids checkpoint_json calls",
        (
            *(1, LATE, "auto", 9, "1,2,3,4,5,6,7,8,9,10,11,12,13"),
            '{"completed_batches": [1], "scan_mapping": [[1, 101], [2, "102"], [11, 111]]}',
            rows(
                CALL_COLUMNS,
                *[
                    ("create", 1, 1, False, "timeout"),
                    ("create", 1, 1, False, "timeout"),
                    ("create", 1, 2, True),
                ],
                *[
                    ("create", 2, 1, False, "a"),
                    ("create", 2, 2),
                    ("create", 3, 5, False, "b"),
                ],
                *[
                    ("create", 3, 5, False, "B"),
                    ("fetch", 12, 4, False, "timeout", 2),
                    ("Create", 4, None, False),
                ],
            ),
        ),
        (
            2,
            LATE,
            "mapped",
            9,
            " +02,,\t1 ,2",
            '{"completed',
            rows(CALL_COLUMNS, ("create", 1, 3, False, "timeout")),
        ),
        (3, LATE, "mapped", 9, f"0,1.0,-3,{2**63}"),
        (4, LATE, "mapped", 9, "77"),
    ),
    "scan_mappings": [
        *mapping_lines(
            1,
            (1, None),
            (3, None),
            (None, None),
            file_name="initial_scan_mapping",
            day=3,
        ),
        *mapping_lines(1, (1, 5), (3, 6), file_name="scan_mapping_old"),
        *mapping_lines(
            1, (1, 4), (5, 5), (6, 7), (8, 7), (77, 88), (9, 10), (9, None), day=2
        )
        * 2,
        *mapping_lines(4, (1, 4)),
    ],
}

RUN_EXPECTED = {
    "scan_id_tokens": [
        *((1, key, str(key), key, None) for key in range(1, 14)),
        *[
            (2, 1, "+02", 2, None),
            (2, 2, "1", 1, None),
            (2, 3, "2", 2, None),
            (4, 1, "77", 77, None),
        ],
        *[
            (3, 1, "0", None, "not_positive"),
            (3, 2, "1.0", None, "not_integer"),
            (3, 3, "-3", None, "not_positive"),
        ],
        (3, 4, "9223372036854775808", None, "not_integer"),
    ],
    "copy_preview": [
        (1, 12, 9, 3, 0, 100.0, 75.0, 9, 18),
        (2, 2, 2, 0, 0, 100.0, 100.0, 2, 4),
    ],
    "checkpoint_progress": [(1, True, 2, 2, 1, 9, 2), (2, False, 1, 1, 0, 0, 2)],
    "pending_scans": [
        *((1, key, 1, False) for key in (2, 3, 4, 7, 9, 10)),
        *[(1, 11, 2, False), (1, 12, 2, False), (2, 1, 1, True), (2, 2, 1, False)],
    ],
    "retry_candidates": [
        (1, 2, 2, 2, None, "retry"),
        (1, 3, 5, 0, "B", "exhausted"),
        (2, 1, 3, 1, "timeout", "retry"),
    ],
    "transfer_errors": [
        (FIRST_DAY, "create", "timeout", 2, 2, 1),
        (FIRST_DAY, "fetch", "timeout", 1, 1, 0),
        *((FIRST_DAY, "create", error, 1, 1, 0) for error in ("a", None, "b", "B")),
    ],
    "copy_run_summary": [
        (1, 0, 12, 1, 4, 7, 12.5, 100 / 12),
        (1, 1, 10, 1, 2, 7, 12.5, 10.0),
        (1, 2, 2, 0, 2, 0, 0.0, 0.0),
        (2, 0, 2, 0, 1, 1, 0.0, 0.0),
        (2, 1, 2, 0, 1, 1, 0.0, 0.0),
        (4, 0, 0, 0, 0, 0, 0.0, 0.0),
    ],
    "mapping_file_history": [
        (1, "initial_scan_mapping", datetime(2025, 1, 3), 0, 2, 1, False),
        (1, "scan_mapping_old", datetime(2025, 1, 1), 2, 0, 0, False),
        (1, "scan_mapping.csv", datetime(2025, 1, 2), 6, 1, 0, True),
        (4, "scan_mapping.csv", datetime(2025, 1, 1), 1, 0, 0, True),
    ],
    "mapping_conflicts": [
        (1, 5, 5, False, False, True, 1),
        (1, 6, 7, False, False, False, 2),
        (1, 8, 7, False, False, False, 2),
        (1, 77, 88, True, True, False, 1),
    ],
}

PAIR_TABLES = {
    "planograms": rows(
        "id name sections",
        *[
            (1, "Milk", rows("id products", (2, [{"action": "additional"}]))),
            (2, "milk"),
            (3, "Soda"),
            (4, ""),
        ],
    ),
    "store_planograms": rows("id planogram_id", (1, 1), (2, 1)),
    "scans": rows("id active_realogram_id", *((key, key) for key in range(1, 8))),
    "realogram_bays": rows(
        "realogram_id bay_id", (1, 2), *((key, 1) for key in range(1, 8))
    ),
    "compliance_reports": rows(
        "id realogram_id planogram_id section_id section_name store_planogram_id scan_created_date compliance_rates",
        (10, 1, 1, 1, "Top", 1, FIRST_DAY, '{"correct": 4, "missing": null}'),
        (11, 1, 1, 3, "Low", 1, FIRST_DAY),
        (20, 2, 1, 1, "Top", 2, FIRST_DAY, '{"correct": 1}'),
        (30, 3, 2, 1, "Top"),
        (40, 4, 3, 1, "Top"),
        (50, 5, 1, 2, "Top", 1, FIRST_DAY, '{"correct": 4}'),
        (60, 6, 4, 1, "Top"),
    ),
    "daily_compliance": rows(
        "store_planogram_id compliance_date pre_compliance post_compliance",
        (1, FIRST_DAY, 50, 60),
        (2, FIRST_DAY, 70, NAN),
    ),
    "majority_logs": rows(
        "id store_planogram_id log_data", (1, 2, '{"2": {"map_by": "vote"}}')
    ),
    "scan_files": rows(
        "scan_id file_id",
        (1, 1),
        (1, 2),
        (1, 3),
        (2, 4),
        (2, 3),
        (2, 9),
        (3, 5),
        (3, 3),
        (4, 6),
    ),
    "image_files": rows(
        "file_id content",
        (1, b"ab"),
        (2, b"ab"),
        (3, b""),
        (4, b"ab"),
        (5, b"a"),
        (6, None),
    ),
    "copy_runs": rows(
        "run_id copy_mode started_at",
        (1, "auto", LATE),
        (2, "auto", LATE),
        (3, "auto", LATE),
        (0, "auto", EARLY),
    ),
    "scan_mappings": [
        *mapping_lines(1, (1, 2), (6, 6), (7, None)),
        *mapping_lines(2, (1, 3)),
        *mapping_lines(3, (1, 4)),
        *mapping_lines(0, (1, 5)),
        *mapping_lines(9, (2, 1), (3, 99)),
    ],
}

PAIR_EXPECTED = {
    "pair_verdicts": [
        (1, 1, 2, 10, 20, "Milk", "Milk", "vote", HIGHER),
        (1, 6, 6, 60, 60, "", "", None, WRONG_NAME),
        (2, 1, 3, 10, 30, "Milk", "milk", None, WRONG_NAME),
        (3, 1, 4, 10, 40, "Milk", "Soda", None, WRONG_NAME),
        (0, 1, 5, 10, 50, "Milk", "Milk", None, ADDITIONAL),
        (9, 2, 1, 20, 10, "Milk", "Milk", None, "No Issues"),
    ],
    "run_verdict_summary": [
        (1, HIGHER, "blue", "CCE6FF", 2, 1, 0, 1 / 3),
        (1, WRONG_SECTION, "orange", "FFE6CC", 2, 1, 0, 1 / 3),
        (1, WRONG_NAME, "red", "FFCCCC", 2, 2, 1, 1 / 3),
        (2, WRONG_NAME, "red", "FFCCCC", 4, 1, 0, 1.0),
        (3, WRONG_NAME, "red", "FFCCCC", 4, 1, 0, 1.0),
        (0, ADDITIONAL, "yellow", "FFFFCC", 2, 1, 0, 0.5),
        (0, WRONG_SECTION, "orange", "FFE6CC", 2, 1, 0, 0.5),
        (9, "No Issues", "green", "CCFFCC", 1, 1, 0, 0.5),
        (9, WRONG_NAME, "red", "FFCCCC", 1, 1, 1, 0.5),
    ],
    "mapping_accuracy_by_method": [
        ("auto", "vote", 1, 0, 0, 1.0),
        ("auto", None, 3, 2, 0, 1 / 3),
        (None, None, 1, 0, 0, 1.0),
    ],
    "planogram_confusions": [
        ("Milk", "Soda", 1, 1, 5, 0.2, 1),
        ("Milk", "milk", 1, 1, 5, 0.2, 2),
    ],
    "pair_section_differences": [
        (1, 1, 2, 1, 1, 0, 0.5),
        (1, 6, 6, 0, 0, 0, None),
        (2, 1, 3, 0, 2, 1, 0.0),
        (3, 1, 4, 0, 2, 1, 0.0),
        (0, 1, 5, 1, 1, 0, 0.5),
        (9, 2, 1, 1, 0, 1, 0.5),
    ],
    "pair_metric_drift": [
        (1, "pre_pog_percentage", 1, 50.0, 70.0, 20.0, 1, 0),
        (1, "ok_count", 1, 4.0, 1.0, 3.0, 0, 1),
        (0, "pre_pog_percentage", 1, 50.0, 50.0, 0.0, 0, 0),
        (0, "post_pog_percentage", 1, 60.0, 60.0, 0.0, 0, 0),
        (0, "ok_count", 1, 4.0, 4.0, 0.0, 0, 0),
        (9, "pre_pog_percentage", 1, 70.0, 50.0, 20.0, 0, 1),
        (9, "ok_count", 1, 1.0, 4.0, 3.0, 1, 0),
        *(
            (run_id, metric, 1, 0.0, 0.0, 0.0, 0, 0)
            for run_id in (1, 0, 9)
            for metric in (
                "pre_osa_percentage",
                "post_osa_percentage",
                "wandering_count",
                "hole_count",
            )
        ),
    ],
    "verdict_regressions": [
        (2, 1, "auto", 1, HIGHER, WRONG_NAME, "regressed"),
        (3, 1, "auto", 2, WRONG_NAME, WRONG_NAME, "same"),
        (0, 1, "auto", 3, WRONG_NAME, ADDITIONAL, "fixed"),
    ],
    "copy_image_audit": [
        (1, 1, 2, 2, 2, 0, 0, True),
        (1, 6, 6, 0, 0, 0, 0, False),
        (2, 1, 3, 2, 2, 1, 1, False),
        (3, 1, 4, 2, 0, 2, 0, False),
        (0, 1, 5, 2, 0, 2, 0, False),
        (9, 2, 1, 2, 2, 0, 0, True),
    ],
}

CASES = {
    name: (tables, expected)
    for tables, expected_by_query in (
        (SHELF_TABLES, SHELF_EXPECTED),
        (RUN_INPUT_TABLES, RUN_EXPECTED),
        (PAIR_TABLES, PAIR_EXPECTED),
    )
    for name, expected in expected_by_query.items()
}


@pytest.mark.parametrize("name", CASES)
def test_query_matches_hand_computed_rows(spark, tmp_path, name):
    tables, expected = CASES[name]
    assert collect_sorted_tuples(
        catalogue()[name](spark, write_instance(tmp_path, **tables))
    ) == sorted(expected, key=repr)


def test_top_ten_queries_limit_rows_and_break_ties_by_id(spark, tmp_path):
    ids = range(1, 13)
    location = write_instance(
        tmp_path,
        scans=rows("id store_id created_at", *((key, 1, LATE) for key in ids[1:]))
        + SHELF_TABLES["scans"][:1],
        realogram_bays=SHELF_TABLES["realogram_bays"],
        compliance_reports=[
            SHELF_TABLES["compliance_reports"][0] | {"id": key, "section_id": key}
            for key in ids
        ],
    )
    latest_scans_df = catalogue()["newest_scans_per_store_day"](spark, location)
    hotspots_df = catalogue()["out_of_stock_hotspots"](spark, location)
    assert sorted(
        collect_sorted_tuples(latest_scans_df, "position", "scan_id", "day_total")
    ) == [(key, 13 - key, 12) for key in ids[:10]]
    assert sorted(collect_sorted_tuples(hotspots_df, "position", "section_id")) == [
        (key, key) for key in ids[:10]
    ]
