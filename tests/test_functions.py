"""Edge-case tests for the column expressions. The malformed JSON is synthetic."""

from __future__ import annotations

import json

import pyarrow as pa
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from shelfscan.functions import json_values, verdicts
from shelfscan.functions.payloads import with_store_pog_id
from shelfscan.operators.copying import profile_payload_keys
from tests.comparing import collect_sorted_tuples
from tests.copy_rules import parse_exactly


def make_string_df(spark, **columns):
    return spark.createDataFrame(
        pa.table(
            {name: pa.array(values, pa.string()) for name, values in columns.items()}
        )
    )


def values(df, column):
    return [value for (value,) in df.select(column).collect()]


def with_exact_json(df, col_name):
    parsed_df = json_values.with_parsed_json(df, col_name, col_name)
    return parsed_df.withColumn(
        col_name, json_values.to_exact_json(json_values.value_at(col_name))
    )


def test_malformed_json_parses_to_null(spark):
    malformed = [
        '{"a":1} x',
        '{"a":1}{}',
        '{"a":1},2',
        '{"a":1}]',
        "{'a':1}",
        '{"a":NaN}',
        '{"a":1,}',
        "",
        None,
    ]
    malformed += [
        '{"a":01.5}',
        '{"a":1.}',
        '{"a":1.5.5}',
        '{"a":-}',
        "{1.5:2}",
        '{"a":"\n1.5"}',
        '{"a":1e}',
    ]
    df = make_string_df(spark, text=malformed)
    assert (
        json_values.with_parsed_json(df, "parsed", "text")
        .filter("parsed IS NOT NULL")
        .isEmpty()
    )
    assert values(with_exact_json(df, "text"), "text") == [None] * len(malformed)


def test_round_trip_preserves_numeric_literals(spark):
    numbers = [
        "6.0",
        "1.50",
        "-0.0",
        "1e400",
        "1E-2",
        "9" * 60,
        "0." + "1" * 60,
        str(2**63),
        '"1.5"',
        '"\\\\"',
    ]
    long_string = json.dumps('" 2.5 ' * 20_000)
    text = f'{{"n":[{",".join(numbers)}],"s":{long_string}}}'
    assert values(
        with_exact_json(make_string_df(spark, text=[text]), "text"), "text"
    ) == [text]


JSON_VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | st.text(),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.text(max_size=4), children, max_size=3),
    max_leaves=6,
)


@settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(JSON_VALUES, min_size=40, max_size=60), st.booleans())
def test_arbitrary_json_round_trips(spark, documents, ensure_ascii):
    serialized = [
        json.dumps(document, ensure_ascii=ensure_ascii, indent=1)
        for document in documents
    ]
    round_tripped = values(
        with_exact_json(make_string_df(spark, text=serialized), "text"), "text"
    )
    assert list(map(parse_exactly, round_tripped)) == list(
        map(parse_exactly, serialized)
    )


def test_json_values_compare_by_exact_value(spark):
    equal_pairs = [
        ("100", "1e2"),
        ("6", "6.0"),
        ("0", "-0.0"),
        ("0.05", "50E-3"),
        ('"\\u68da"', '"棚"'),
    ]
    equal_pairs += [
        ('{"a":1,"b":[2.50]}', '{ "b": [25e-1], "a": 1 }'),
        ("10000000000", "1e+10"),
    ]
    unequal_pairs = [
        ("1", '"1"'),
        ("1", "true"),
        ("[1,2]", "[2,1]"),
        ('"1.0"', '"1"'),
        ("1", "-1"),
        ("10", "1"),
    ]
    unequal_pairs += [
        (str(2**53), str(2**53 + 1)),
        ("0.1", "0.1" + "0" * 50 + "1"),
        ("null", "{}"),
    ]
    left, right = zip(*equal_pairs, *unequal_pairs)
    df = with_exact_json(
        with_exact_json(make_string_df(spark, a=left, b=right), "a"), "b"
    )
    assert values(df, json_values.json_equals(df.a, df.b)) == [True] * len(
        equal_pairs
    ) + [False] * len(unequal_pairs)


def test_extracts_store_planogram_id_from_payload(spark):
    cases = {
        '{"_raw_data": {"store_planogram": 7, "store_planogram_id": 8}}': "7",
        '{"_raw_data": {"store_planogram": 0, "store_planogram_id": 8}}': "8",
        '{"_raw_data": {"store_planogram": true, "store_planogram_id": 2.5}}': None,
        '{"_raw_data": {"store_planogram": "0"}}': "0",
        '{"_raw_data": {}, "store_planogram": 7}': None,
        '{"_raw_data": null, "store_planogram": 18446744073709551617}': "18446744073709551617",
        '{"store_planogram": null, "store_planogram_id": -8}': "-8",
        '{"store_planogram_id": 8}': None,
    }
    result_df = with_store_pog_id(
        make_string_df(spark, case=list(cases), provided_values=list(cases))
    )
    assert collect_sorted_tuples(result_df) == sorted(cases.items(), key=repr)


@pytest.mark.parametrize(
    ("source", "target", "five_way", "four_way"),
    [
        (
            ("A", "s", False, 50.0),
            ("B", "t", True, 90.0),
            verdicts.WRONG_PLANOGRAM,
            verdicts.DIFFERENT_PLANOGRAM,
        ),
        (
            ("A", "s", False, 50.0),
            ("A", "S", True, 90.0),
            verdicts.WRONG_SECTION,
            verdicts.DIFFERENT_SECTION,
        ),
        (
            ("A", "s", False, 50.0),
            ("A", "s", True, 90.0),
            verdicts.ADDITIONAL_SECTION,
            verdicts.BETTER_MAPPING,
        ),
        (
            ("A", "s", True, 50.0),
            ("A", "s", True, 90.0),
            verdicts.HIGHER_COMPLIANCE,
            verdicts.BETTER_MAPPING,
        ),
        (
            ("A", "s", True, 50.0),
            ("A", "s", False, float("nan")),
            verdicts.NO_ISSUES,
            verdicts.NO_ISSUES,
        ),
        (
            (None, None, False, 0.0),
            (None, None, False, 0.0),
            verdicts.WRONG_PLANOGRAM,
            verdicts.NO_ISSUES,
        ),
        (
            ("A", "", False, 0.0),
            ("A", "", False, 0.0),
            verdicts.WRONG_SECTION,
            verdicts.NO_ISSUES,
        ),
    ],
)
def test_first_matching_rule_determines_verdict(
    spark, source, target, five_way, four_way
):
    names = (
        "planogram_name",
        "section_name",
        "is_additional_section",
        "pre_pog_percentage",
    )
    sides = {"source": source, "target": target}
    df = spark.range(1).withColumns(
        {f"{s}_{n}": lit(v) for s, side in sides.items() for n, v in zip(names, side)}
    )
    assert df.select(
        verdicts.five_way_verdict(), verdicts.four_way_verdict()
    ).first() == (five_way, four_way)
