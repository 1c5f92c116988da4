"""Strict, typed accessors for JSON with no fixed schema.

Values are stored as variants, which preserve their JSON type. There is no type coercion: `"7"` is not a number and
`true` is not 1. Documents are escaped before parsing so that no value is lost or altered.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    create_map,
    expr,
    isnotnull,
    isnull,
    length,
    lit,
    ltrim,
    regexp_extract,
    regexp_extract_all,
    rpad,
    rtrim,
    sha2,
    sort_array,
    substring,
    to_json,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    unhex,
    when,
)

from shelfscan.functions import json_shield
from shelfscan.functions.json_shield import (
    BARE_CLOSING,
    BARE_OPENING,
    END_SENTINEL,
    NUMBER,
    STRING,
)
from shelfscan.sources.scratch import materialize

# Column expressions to add, keyed by name. Each step can reference columns added by earlier steps.
Step = dict[str, Column]

_LABEL_PATTERN = (
    rf'^(?:-?[0-9]|(?!{BARE_OPENING})"|{BARE_OPENING}-?[0-9]++{BARE_CLOSING})'
)

_TYPE_BY_FIRST_CHARACTER = {
    "n": "null",
    "t": "boolean",
    "f": "boolean",
    '"': "string",
    "[": "array",
    "{": "object",
}


def _parse_with_spark(df: DataFrame, output_col: str, json_col: str) -> DataFrame:
    """Add the parsed document and an `_outsized` flag for parse failures that may be due to size or depth limits.

    Spark's parser ignores trailing content after the first value, so the text is wrapped in an array whose next
    element must be the end sentinel. Using two projections prevents Spark from reparsing for each reference.
    """
    validated = when(
        try_variant_get(output_col, "$[1]", "string") == END_SENTINEL, col(output_col)
    )
    is_oversized = when(isnull(output_col), _may_exceed_limits(json_col)).otherwise(
        False
    )
    return df.withColumn(output_col, _parse_as_array(json_col)).withColumns(
        {"_outsized": is_oversized, output_col: validated}
    )


def _parse_as_array(json_col: str) -> Column:
    return try_parse_json(
        concat(
            lit("["),
            json_shield.escape_json(col(json_col)),
            lit(f",{json.dumps(END_SENTINEL)}]"),
        )
    )


def _may_exceed_limits(json_col: str) -> Column:
    return isnotnull(json_col) & json_shield.may_exceed_limits(col(json_col))


def _is_oversized(json_col: str) -> Column:
    """Compute the `_outsized` flag from raw JSON, parsing only the documents that may exceed the limits."""
    return when(
        _may_exceed_limits(json_col), _parse_as_array(json_col).isNull()
    ).otherwise(False)


def _parse_with_python(df: DataFrame, output_col: str, json_col: str) -> DataFrame:
    """Filter to rows with oversized JSON and parse them with the Python fallback."""
    document = json_shield.parse_large_json(
        col(json_col), col(df.columns[0]).cast("string")
    )
    return df.filter(_is_oversized(json_col)).withColumn(output_col, document)


def with_parsed_json(df: DataFrame, output_col: str, json_col: str) -> DataFrame:
    """Parse `json_col` into `output_col` for use with `value_at` and related accessors.

    The result is null unless the input is exactly one complete JSON value.

    An initial scan looks for very large or deeply nested documents that Spark's parser rejects. Only if any exist
    does the plan include a Python fallback branch for those rows. This scan is cheaper than materializing a wide
    result. If the result is narrow or will be materialized anyway, use `read_documents` to avoid the extra scan.
    """
    if not df.filter(_is_oversized(json_col)).count():
        return _parse_with_spark(df, output_col, json_col).drop("_outsized")
    spark_parsed_df = _parse_with_spark(
        df.filter(~_is_oversized(json_col)), output_col, json_col
    ).drop("_outsized")
    return spark_parsed_df.unionByName(_parse_with_python(df, output_col, json_col))


def read_documents(
    df: DataFrame, output_col: str, json_col: str, columns: Sequence[str], *steps: Step
) -> DataFrame:
    """Parse JSON as in `with_parsed_json`, apply each step, and return `columns` as a materialized DataFrame.

    The first pass flags oversized documents. The input is scanned again only if any are found.
    """

    def apply_steps(parsed_df: DataFrame) -> DataFrame:
        return reduce(lambda acc, step: acc.withColumns(step), steps, parsed_df)

    materialized_df = materialize(
        apply_steps(_parse_with_spark(df, output_col, json_col)).select(
            *columns, "_outsized"
        ),
        "documents",
    )
    if materialized_df.filter("_outsized").isEmpty():
        return materialized_df.drop("_outsized")
    oversized_df = materialize(
        apply_steps(_parse_with_python(df, output_col, json_col)).select(*columns),
        "documents",
    )
    return materialized_df.filter("NOT _outsized").drop("_outsized").union(oversized_df)


def _extract(document_col: str, keys: tuple[str, ...], data_type: str) -> Column:
    return expr(
        f"try_variant_get({document_col}, '{'.'.join(('$[0]', *keys))}', '{data_type}')"
    )


def value_at(document_col: str, *keys: str) -> Column:
    """Return the value at a key path, preserving JSON null, or SQL null if the path is missing."""
    return _extract(document_col, keys, "variant")


def object_at(document_col: str, *keys: str) -> Column:
    """Return the object at a key path as a map, or null if the value is missing or not an object."""
    return _extract(document_col, keys, "map<string,variant>")


def has_object(document_col: str, *keys: str) -> Column:
    """Check whether the value at a key path is an object. Unlike `object_at`, this does not copy its fields."""
    return _extract(document_col, keys, "struct<_:int>").isNotNull()


def non_empty_object_text(document_col: str, json_col: str) -> Column:
    """Return the raw JSON in `json_col` if the document is a non-empty object, otherwise null."""
    return when(has_object(document_col) & col(json_col).contains(":"), col(json_col))


def as_list(value: Column) -> Column:
    """Return the elements of a JSON array, or null for any other type."""
    return try_variant_get(value, "$", "array<variant>")


def to_exact_json(value: Column) -> Column:
    """Serialize a value to JSON, preserving the original number formatting."""
    return json_shield.unescape_json(to_json(value))


def unescape_keys(keys: Column) -> Column:
    """Unescape and sort an array of object keys."""
    return sort_array(transform(keys, json_shield.plain_text))


def as_number(value: Column) -> Column:
    """Return a JSON number as a double, or null for any other type."""
    return to_exact_json(value).try_cast("double")


def _split_number(text: Column) -> tuple[Column, Column, Column]:
    """Split a number into its sign, significant digits (empty for zero) and decimal point position."""
    pattern = r"^(-?)([0-9]+)\.?([0-9]*)[eE]?(.*)"
    sign, integer_part, fraction, exponent = (
        regexp_extract(text, pattern, group) for group in (1, 2, 3, 4)
    )
    digits = ltrim(concat(integer_part, fraction), lit("0"))
    shift = when(exponent == "", 0).otherwise(exponent.try_cast("decimal(36,0)"))
    return sign, rtrim(digits, lit("0")), shift + length(digits) - length(fraction)


def as_whole_number(value: Column) -> Column:
    """Return an integral number in any notation (12, 12.0, 1.2e1) as a bigint, or null for any other value."""

    def parse_integral(text: Column) -> Column:
        sign, digits, magnitude = _split_number(text)
        expanded = concat(sign, rpad(digits, magnitude.cast("int"), "0")).try_cast(
            "bigint"
        )
        integral_value = when(digits == "", 0).when(
            magnitude.between(length(digits), 19), expanded
        )
        return when(text.rlike("^[-0-9]"), integral_value)

    return coalesce(
        to_json(value).try_cast("bigint"),
        transform(array(to_exact_json(value)), parse_integral)[0],
    )


def as_integer(value: Column) -> Column:
    """Return an integer literal as a bigint, or null on overflow or for any other value."""
    return to_exact_json(value).try_cast("bigint")


def as_label(value: Column) -> Column:
    """Return a string or an integer literal of any length as text, or null for any other value."""
    return when(
        to_json(value).rlike(_LABEL_PATTERN),
        json_shield.plain_text(value.try_cast("string")),
    )


def json_type(value: Column) -> Column:
    """Return the JSON type name: null, boolean, number, string, array or object."""
    type_map = create_map(
        *(lit(item) for pair in _TYPE_BY_FIRST_CHARACTER.items() for item in pair)
    )
    return coalesce(
        try_element_at(type_map, substring(to_exact_json(value), 1, 1)), lit("number")
    )


def _normalize_token(token: Column) -> Column:
    """Normalize a number to sign, significant digits and exponent, so that 100, 100.0 and 1e2 compare equal.

    Non-numeric tokens are returned unchanged.
    """
    sign, digits, magnitude = _split_number(token)
    normalized = when(digits == "", "0").otherwise(
        concat(sign, digits, lit("e"), magnitude.cast("string"))
    )
    return coalesce(when(token.rlike("^[-0-9]"), normalized), token)


def _normalize_tokens(text: Column) -> Column:
    return transform(
        regexp_extract_all(text, lit(f"{STRING}|{NUMBER}|."), 0), _normalize_token
    )


def json_equals(left: Column, right: Column) -> Column:
    """Compare two `to_exact_json` strings for equality, ignoring number formatting. Return null if either is null."""
    return (left == right) | (_normalize_tokens(left) == _normalize_tokens(right))


def json_digest(text: Column) -> Column:
    """Hash a `to_exact_json` string into a SHA-256 join key. Values equal under `json_equals` get the same key."""
    return unhex(sha2(array_join(_normalize_tokens(text), ""), 256))
