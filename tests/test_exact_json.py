"""Tests for JSON that a lenient or size-limited parser would drop or alter. All inputs are synthetic."""

from __future__ import annotations

from itertools import product

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col, map_keys

from shelfscan.functions import json_shield
from shelfscan.functions.json_values import to_exact_json, unescape_keys
from shelfscan.functions.payloads import with_request_body
from shelfscan.operators.audits import audit_payloads
from shelfscan.operators.facts import with_rates
from shelfscan.operators.mappings import PAIR_COLUMNS
from tests.comparing import collect_sorted_tuples
from tests.instances import mapping_lines

LONG_KEY = f'"{"k" * 50_001}"'
DEEP_JSON = "[" * 20_000 + r'{"z":1.50,"a":"\"\\u0000\u0000 \ud83d é"}' + "]" * 20_000
DEEP_JSON_SORTED_KEYS = (
    "[" * 20_000 + r'{"a":"\"\\u0000\u0000 \ud83d é","z":1.50}' + "]" * 20_000
)
EDGE_CASE_JSON = r'{"a":"a\ud83db","b":"\u0000number:5","c":"\u0000<5\u0000>","d":["\\u0000<1","\\\udc00",1.0,-7,true,null]}'


def collect_request_bodies(instance_of, payloads: list[str]) -> list[tuple]:
    scans_df = instance_of(
        scans=[
            {"id": scan_id, "provided_values": payload}
            for scan_id, payload in enumerate(payloads)
        ]
    ).scans
    rows = (
        with_request_body(scans_df)
        .select("id", "mapped_problem", to_exact_json(col("body")))
        .collect()
    )
    return [row[1:] for row in sorted(rows)]


def test_valid_json_of_any_size_round_trips_except_for_key_order(instance_of):
    requests = [
        EDGE_CASE_JSON,
        f'{{"b":"{"x" * 20_000_001}"}}',
        f"{{{LONG_KEY}:{EDGE_CASE_JSON}}}",
        f'{{"deep":{DEEP_JSON}}}',
    ]
    requests += [f'{{"n":{"7" * 5001}}}', f'{{"deep":{"[" * 1001}{"]" * 1001}}}']
    actual = collect_request_bodies(
        instance_of, [f'{{"_raw_data": {request}}}' for request in requests]
    )
    expected = [
        (None, request.replace(DEEP_JSON, DEEP_JSON_SORTED_KEYS))
        for request in requests
    ]
    assert [
        row == expected_row for row, expected_row in zip(actual, expected, strict=True)
    ] == [True] * len(requests)


def test_rejects_invalid_json_of_any_size(instance_of):
    payloads = [
        f'{{"_raw_data":{{"a":1}}}},{suffix}'
        for suffix in ('"end of document"', r'"\u0000end"', r'"\u0000end"]')
    ]
    invalid_fragments = [
        "NaN",
        "01",
        "1 2",
        "{1.5:2}",
        "{[]:2}",
        '"open',
        '"\n"',
        "[1,]",
        "[}",
        r'"\ud83"',
    ]
    payloads += [f"{{{LONG_KEY}:{fragment}}}" for fragment in invalid_fragments]
    payloads += [
        f'{{"a":{"[" * 1200}{fragment}{"]" * 1200}}}' for fragment in invalid_fragments
    ]
    payloads += [f'{{"a":{DEEP_JSON}', f'{{"a":{DEEP_JSON}}}]', "[" * 100_000]
    assert collect_request_bodies(instance_of, payloads) == [
        ("invalid_payload", None)
    ] * len(payloads)


def test_json_over_variant_size_limit_raises_with_row_id(instance_of, monkeypatch):
    monkeypatch.setattr(json_shield, "MAX_VARIANT_BYTES", 1000)
    with pytest.raises(PythonException, match="row 1 is valid, but too large"):
        collect_request_bodies(instance_of, ["{}", f"{{{LONG_KEY}:1}}"])


def test_audit_is_consistent_for_small_and_oversized_payloads(instance_of):
    equal_pairs = [
        ('"A"', r'"\u0041"'),
        ('{"x":1,"y":2}', '{"y":2.0, "x":0, "x":1}'),
        (r'"\u001f/\b"', r'"\u001F\/\u0008"'),
    ]
    equal_pairs += [
        ('{"😀":1,"～":"é"}', r'{"\uff5e":"\u00e9","\ud83d\ude00":1}'),
        (r'"\u0000#0"', r'"\u0000\u00230"'),
    ]
    unequal_pairs = [
        ('"A"', '"a"'),
        ("[1,2]", "[2,1]"),
        ("1", '"1"'),
        (r'"\\u001f"', r'"\\u001F"'),
    ]

    def build_request(side: int, depth: int, oversized: bool) -> str:
        nested_fields = (
            f'"{key}":{"[" * depth}{pair[side]}{"]" * depth}'
            for key, pair in enumerate(equal_pairs + unequal_pairs)
        )
        padding = f"{{{LONG_KEY}:0}}" if oversized else "0"
        return f'{{{",".join(nested_fields)},"files":{padding}}}'

    cases = list(product((1, 250, 1200), (False, True), (False, True)))
    payloads = [
        build_request(side, depth, oversized[side])
        for depth, *oversized in cases
        for side in (0, 1)
    ]
    instance = instance_of(
        scans=[
            {"id": scan_id, "provided_values": payload}
            for scan_id, payload in enumerate(payloads)
        ],
        copy_runs=[{"run_id": 1, "copy_mode": "mapped"}],
        scan_mappings=mapping_lines(
            1, *((scan_id, scan_id + 1) for scan_id in range(0, len(payloads), 2))
        ),
    )
    audit_df = audit_payloads(
        instance.scan_mappings.select(*PAIR_COLUMNS),
        instance.copy_runs,
        instance,
        instance,
    )
    assert collect_sorted_tuples(audit_df, "changed_keys") == [(list("5678"),)] * len(
        cases
    )


def test_unescapes_object_keys(instance_of):
    scans_df = instance_of(
        scans=[
            {"id": 1, "provided_values": r'{"\u0000<":1,"\ud83d":2,"\ud83d\ude00":3}'}
        ]
    ).scans
    assert with_request_body(scans_df).select(unescape_keys(map_keys("body"))).first()[
        0
    ] == ["\0<", "\ufffd", "😀"]


def test_counts_parse_only_when_exactly_representable_as_bigint(instance_of):
    counts = {
        "1e-25": None,
        "12.00000000000000000001": None,
        "1200e-2": 12,
        "-0.012E3": -12,
        "0e999999999999": 0,
    }
    counts |= {
        "1e-999999999": None,
        "1e19": None,
        f"{2**63 - 1}.0": 2**63 - 1,
        str(2**63): None,
        '"1.0"': None,
    }
    counts |= {f"1e{'9' * 50}": None, f'8,"x":{"1" * 1001}': 8, f'9,"x":{DEEP_JSON}': 9}
    reports = [
        {"id": report_id, "compliance_rates": f'{{"correct":{text}}}'}
        for report_id, text in enumerate(counts)
    ]
    rates_df = with_rates(instance_of(compliance_reports=reports).compliance_reports)
    assert sorted(collect_sorted_tuples(rates_df, "id", "ok_count")) == list(
        enumerate(counts.values())
    )
