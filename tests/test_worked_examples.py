"""Small test cases with hand-computed expected results."""

from __future__ import annotations

import json
from datetime import date, datetime

from shelfscan.operators import audits, calls, reports
from shelfscan.operators.mappings import mapped_pairs
from tests.comparing import collect_sorted_tuples

MAPPING_FILE = {
    "run_id": 1,
    "file_name": "scan_mapping.csv",
    "written_at": datetime(2025, 1, 1),
    "line_no": 1,
}


def test_enriched_facts_for_scans_with_and_without_bays_and_reports(instance_of):
    base_report = {"realogram_id": 1, "store_planogram_id": 1, "section_id": 1}
    instance = instance_of(
        scans=[
            {"id": 5, "active_realogram_id": 1, "store_id": 77},
            {"id": 6, "active_realogram_id": 2},
        ],
        realogram_bays=[{"realogram_id": 1, "bay_id": bay} for bay in (1, 2)],
        compliance_reports=[
            base_report
            | {"id": 1, "planogram_id": 7, "compliance_rates": '{"osa": 0.9}'},
            base_report
            | {
                "id": 2,
                "planogram_id": 7,
                "store_planogram_id": 2,
                "compliance_rates": '{"osa": null}',
            },
            base_report | {"id": 3, "planogram_id": 8, "section_id": 2},
            base_report | {"id": 4, "planogram_id": 7, "realogram_id": 2},
        ],
        store_planograms=[{"id": 1, "planogram_id": 7}],
        planograms=[
            {
                "id": 7,
                "sections": [
                    {"id": 1, "products": [{"action": "Add ADDITIONAL facing"}]}
                ],
            }
        ],
        majority_logs=[
            {"id": 1, "store_planogram_id": 1, "log_data": '{"5": {"map_by": "vote"}}'},
            {
                "id": 2,
                "store_planogram_id": 1,
                "scan_created_date": date(2025, 1, 2),
                "log_data": "{}",
            },
        ],
    )
    columns = [
        "compliance_report_id",
        "planogram_id",
        "is_additional_section",
        "osa_percentage",
        "map_by_value",
    ]
    rows = collect_sorted_tuples(
        reports.enriched_facts(instance), *columns, "store_id", *reports.LAYOUT_COUNTS
    )

    assert rows == [
        *[(1, 7, True, 0.9, "vote", None, 2, 3, 1, 1)] * 2,
        *[(2, 7, True, None, None, None, 2, 3, 1, 1)] * 2,
        *[(3, None, False, 0.0, "vote", None, 2, 3, 1, 1)] * 2,
        (None, None, False, 0.0, None, None, 0, 0, 0, 0),
    ]


def test_quality_gates_pass_at_threshold(instance_of):
    call_log = [
        {
            "batch": ok_count,
            "attempt": 1,
            "stage": stage,
            "item_id": item_id,
            "ok": item_id < ok_count,
        }
        for stage, ok_count in (
            ("fetch", 8),
            ("fetch", 7),
            ("create", 5),
            ("create", 4),
        )
        for item_id in range(10)
    ]
    gates_df = calls.quality_gates(
        calls.logged_calls(
            instance_of(copy_runs=[{"run_id": 1, "calls": call_log}]).copy_runs
        )
    )
    assert collect_sorted_tuples(gates_df, "percent", "under_gate") == [
        (40, True),
        (50, False),
        (70, True),
        (80, False),
    ]


def test_success_rate_excludes_failed_scans_from_denominator(spark):
    statuses_df = spark.createDataFrame(
        ["created"] * 6 + ["failed", "skipped"] * 2, "string"
    ).toDF("status")
    assert statuses_df.agg(*calls.outcome_counts()).first() == (10, 6, 2, 2, 75.0, 60.0)


def test_payload_audit_reports_leaked_missing_and_changed_keys(instance_of):
    original = {
        "id": 1,
        "aisle": "A",
        "note": None,
        "tilt": 6,
        "trace": 2**53,
        "device": {"a": 1, "b": 2},
        "store": 1,
    }
    copied = {
        "aisle": "A",
        "tilt": 6.0,
        "trace": 2**53 + 1,
        "device": {"b": 2, "a": 1},
        "store": 399.0,
        "new": 1,
    }
    instance = instance_of(
        scans=[
            {"id": key, "provided_values": json.dumps(payload)}
            for key, payload in ((1, original), (2, copied))
        ],
        copy_runs=[{"run_id": 1, "copy_mode": "auto", "target_store_id": 399}],
        scan_mappings=[MAPPING_FILE | {"source_scan_id": 1, "target_scan_id": 2}],
    )
    audit_df = audits.audit_payloads(
        mapped_pairs(instance.scan_mappings), instance.copy_runs, instance, instance
    )
    assert collect_sorted_tuples(audit_df) == [
        (1, 1, 2, ["aisle"], ["note"], ["trace"], True)
    ]


def test_unrecorded_copy_has_same_images_different_file_ids_and_no_mapping(instance_of):
    contents = dict(enumerate([b"a", b"b", b"b", b"a", b"a", b"", b"a", b"b"], start=1))
    origin = 1
    unrecorded = 2
    shared_file = 3
    recorded = 4
    fewer_images = 5
    files_by_scan = {
        origin: [1, 2],
        unrecorded: [3, 4, 5, 6],
        shared_file: [1, 3],
        recorded: [7, 8],
        fewer_images: [7],
    }
    instance = instance_of(
        scans=[{"id": key} for key in files_by_scan],
        scan_files=[
            {"scan_id": key, "file_id": file}
            for key, files in files_by_scan.items()
            for file in files
        ],
        image_files=[
            {"file_id": key, "content": content} for key, content in contents.items()
        ],
        scan_mappings=[MAPPING_FILE | {"target_scan_id": recorded}],
    )
    copies_df = audits.find_unrecorded_copies(instance, instance.scan_mappings)
    assert collect_sorted_tuples(
        copies_df, "scan_id", "origin_scan_id", "image_count", "group_size"
    ) == [(unrecorded, origin, 2, 4)]
