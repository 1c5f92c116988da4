r"""Escape and unescape JSON content that Spark's variant parser would alter or reject.

The parser reformats and rounds numbers, replaces unpaired surrogates with `?`, and rejects very long strings and
very deep nesting. Escaped text marks placeholders with a NUL character, which JSON can only encode as `\u0000`:

- NUL followed by `uXXXX` encodes an unpaired surrogate or NUL itself, so input cannot collide with a marker;
- a string between NUL `<` and NUL `>` is raw JSON to be emitted unquoted: a number or a deeply nested value, with
  each quote and backslash prefixed by a NUL.
"""

from __future__ import annotations

import json
import re
import struct
import sys
from itertools import accumulate

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import (
    exists,
    lit,
    octet_length,
    pandas_udf,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    when,
)
from pyspark.sql.types import VariantType, VariantVal

# JSON token patterns. Possessive quantifiers keep matching iterative regardless of input length.
STRING = r'"(?:[^"\\]++|\\.)*+"'
NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
BARE_OPENING = r'"\\u0000<'
BARE_CLOSING = r'\\u0000>"'

# Sentinel string that cannot occur in escaped JSON.
END_SENTINEL = "\0end"

_SHORT_INTEGER = r"-?[0-9]{1,18}+(?![0-9.eE])"
_UNSAFE_CODE_UNIT = r"(?:0000|[dD][89a-fA-F][0-9a-fA-F]{2})"
_SURROGATE_PAIR = r"\\u[dD][89abAB][0-9a-fA-F]{2}\\u[dD][c-fC-F][0-9a-fA-F]{2}"

# Matches the markers to strip when unescaping. Capture groups hold the characters to preserve.
_ESCAPE_MARKERS = (
    rf'(\\\\)|{BARE_OPENING}|{BARE_CLOSING}|(\\)u0000(?=u)|\\u0000\\(["\\])'
)

# Spark's parser accepts any valid JSON below all of these limits.
_SAFE_STRING_BYTES = 25_000
_SAFE_DEPTH = 900
_SAFE_TEXT_BYTES = 2**22

# The Python fallback parser stores values nested beyond this depth as text, serialized the way Spark would.
_MAX_PARSE_DEPTH = 100

# Spark's maximum variant size, and the header bytes for each value type and for the metadata (key dictionary).
MAX_VARIANT_BYTES = 128 * 2**20
_VARIANT_HEADERS = {
    None: b"\x00",
    True: b"\x04",
    False: b"\x08",
    int: b"\x18",
    str: b"\x40",
    list: b"\x1f",
    dict: b"\x7e",
}
_METADATA_HEADER = b"\xc1"


def escape_json(text: Column) -> Column:
    """Escape JSON so parsing preserves escapes, decimals, exponents and long integers. Invalid JSON stays invalid."""
    escape_pattern = rf"\G((?:[^\\]++|{_SURROGATE_PAIR}|\\(?!u{_UNSAFE_CODE_UNIT}).)*+)\\(u{_UNSAFE_CODE_UNIT})"
    number_pattern = (
        rf'\G((?:[^"0-9-]++|{STRING}|{_SHORT_INTEGER})*+)({NUMBER})(?!\s*:)'
    )
    escaped = when(
        text.contains("\\u"), regexp_replace(text, escape_pattern, r"$1\\u0000$2")
    ).otherwise(text)
    numbers_escaped = regexp_replace(
        escaped, number_pattern, f"$1{BARE_OPENING}$2{BARE_CLOSING}"
    )
    # Fast path: most documents need no escaping.
    return when(
        text.contains("\\u") | text.rlike("[0-9]{1,18}+[0-9.eE]"), numbers_escaped
    ).otherwise(text)


def unescape_json(text: Column) -> Column:
    """Restore JSON text by removing its escape markers."""
    return regexp_replace(text, _ESCAPE_MARKERS, "$1$2$3")


def plain_text(string: Column) -> Column:
    """Unescape a key or string value. Unpaired surrogates become U+FFFD because UTF-8 cannot encode them."""
    return regexp_replace(
        regexp_replace(string, r"\x00u[dD]...", "\ufffd"), r"\x00[<>]|(\x00)u0000", "$1"
    )


def may_exceed_limits(text: Column) -> Column:
    """Check whether JSON text may exceed the size or depth limits of Spark's parser."""
    tokens = regexp_extract_all(text, lit(STRING), 0)
    size = octet_length(text)
    has_long_string = exists(tokens, lambda x: octet_length(x) > _SAFE_STRING_BYTES)
    may_exceed_depth = regexp_count(text, lit(r"[\[{]")) > _SAFE_DEPTH
    return (size > 2 * _SAFE_DEPTH) & (
        (size > _SAFE_TEXT_BYTES) | may_exceed_depth | has_long_string
    )


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _build_sorted_object(members: list[tuple[str, object]]) -> dict:
    """Build a dict with variant semantics: keep the last value for duplicate keys and sort in Java (UTF-16) order."""
    return dict(sorted(members, key=lambda member: member[0].encode("utf-16-be")))


def _parse_tokens(tokens: list[str]) -> object:
    return json.loads(
        " ".join(tokens),
        parse_constant=_reject_constant,
        object_pairs_hook=_build_sorted_object,
    )


def _serialize_value(value: object) -> str:
    """Serialize an escaped value as Spark would, then unescape it. Nested parts appear as a NUL plus their index."""
    text = re.sub(
        r'"\\u0000#([0-9]+)"',
        "\0\\1",
        json.dumps(value, ensure_ascii=False, separators=(",", ":")),
    )
    text = re.sub(
        r"\\u(00..)|\\.",
        lambda match: rf"\u{match[1].upper()}" if match[1] else match[0],
        text,
    )
    return re.sub(_ESCAPE_MARKERS, r"\1\2\3", text)


def _assemble_parts(parts: list[str]) -> str:
    """Return the last part produced by `_serialize_value`, with all nested placeholders expanded."""
    chunks, stack = [], [len(parts) - 1]
    while stack:
        if isinstance(item := stack.pop(), str):
            chunks.append(item)
        else:
            segments = re.split(r"\x00([0-9]+)", parts[item])
            stack += reversed(
                [
                    int(segment) if index % 2 else segment
                    for index, segment in enumerate(segments)
                ]
            )
    return "".join(chunks)


def _encode_raw_literal(text: str) -> str:
    return json.dumps("\0<" + re.sub(r'["\\]', "\0\\g<0>", text) + "\0>")


def _escape_token(token: str) -> str:
    if re.fullmatch(NUMBER, token) and not re.fullmatch(_SHORT_INTEGER, token):
        return _encode_raw_literal(token)
    escape_pattern = rf"{_SURROGATE_PAIR}|\\(u{_UNSAFE_CODE_UNIT})|\\."
    return re.sub(
        escape_pattern,
        lambda match: rf"\u0000{match[1]}" if match[1] else match[0],
        token,
    )


def _load_escaped_json(text: str) -> object:
    """Escape and parse JSON, storing deeply nested values as text to bound recursion. Raise `ValueError` if invalid."""
    tokens = re.findall(rf'{STRING}|[^ \t\r\n\[\]{{}}:,"]+|[\[\]{{}}:,]|"[\s\S]*', text)
    escaped_tokens, bracket_stack, parts = [], [], []
    for index, token in enumerate(tokens):
        escaped_tokens.append(_escape_token(token))
        if token == ":" and not tokens[index - 1].startswith('"'):
            raise ValueError("a key is no string")
        if token in ("[", "{"):
            bracket_stack.append(len(escaped_tokens) - 1)
        elif token in ("]", "}") and bracket_stack:
            start = bracket_stack.pop()
            if bracket_stack and len(bracket_stack) % _MAX_PARSE_DEPTH == 0:
                parts.append(_serialize_value(_parse_tokens(escaped_tokens[start:])))
                is_outermost = len(bracket_stack) == _MAX_PARSE_DEPTH
                escaped_tokens[start:] = [
                    (
                        _encode_raw_literal(_assemble_parts(parts))
                        if is_outermost
                        else rf'"\u0000#{len(parts) - 1}"'
                    )
                ]
    if bracket_stack:
        raise ValueError("a bracket stays open")
    return _parse_tokens(escaped_tokens)


def _pack_uint32(*numbers: int) -> bytes:
    return struct.pack(f"<{len(numbers)}I", *numbers)


def _pack_with_offsets(parts: list[bytes]) -> bytes:
    return _pack_uint32(*accumulate(map(len, parts), initial=0)) + b"".join(parts)


def _encode_variant(document: object) -> VariantVal:
    """Encode a document as a Parquet variant with 4-byte size fields. PySpark's own builder is limited to 16 MB."""
    key_ids: dict[str, int] = {}

    def encode_value(value: object) -> bytes:
        if isinstance(value, dict):
            field_ids = [key_ids.setdefault(key, len(key_ids)) for key in value]
            return (
                _VARIANT_HEADERS[dict]
                + _pack_uint32(len(field_ids), *field_ids)
                + _pack_with_offsets([encode_value(child) for child in value.values()])
            )
        if isinstance(value, list):
            return (
                _VARIANT_HEADERS[list]
                + _pack_uint32(len(value))
                + _pack_with_offsets([encode_value(element) for element in value])
            )
        if isinstance(value, str):
            return (
                _VARIANT_HEADERS[str]
                + _pack_uint32(len(value.encode()))
                + value.encode()
            )
        return (
            _VARIANT_HEADERS[int] + struct.pack("<q", value)
            if type(value) is int
            else _VARIANT_HEADERS[value]
        )

    value_bytes = encode_value(document)
    return VariantVal(
        value_bytes,
        _METADATA_HEADER
        + _pack_uint32(len(key_ids))
        + _pack_with_offsets([key.encode() for key in key_ids]),
    )


def _parse_large_json_batch(texts: pd.Series, rows: pd.Series) -> pd.Series:
    def parse(text: str, row_id: str) -> VariantVal | None:
        try:
            document = _load_escaped_json(text)
        except ValueError:
            return None
        variant = _encode_variant([document])
        if max(len(variant.value), len(variant.metadata)) > MAX_VARIANT_BYTES:
            raise ValueError(
                f"the JSON document of row {row_id} is valid, but too large for Spark to hold"
            )
        return variant

    return pd.Series(map(parse, texts, rows), dtype=object)


def parse_large_json(text: Column, row_id: Column) -> Column:
    """Parse `text` in a pandas UDF. Return the escaped value in a one-element variant array, or null for invalid JSON.

    A document that exceeds the variant size limit fails the job, with `row_id` in the error message.
    """
    # Pickle this module by value so JSON parsing does not require the package to be installed on executors.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    return pandas_udf(_parse_large_json_batch, VariantType()).asNondeterministic()(
        text, row_id
    )
