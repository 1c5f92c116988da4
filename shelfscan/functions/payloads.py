"""Parse scan capture requests and build the request payloads for scan copies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    ltrim,
    rtrim,
    struct,
    to_json,
    when,
)

from shelfscan.functions.id_lists import stripped
from shelfscan.functions.json_values import (
    Step,
    as_label,
    has_object,
    object_at,
    read_documents,
    value_at,
    with_parsed_json,
)

# A mapped copy keeps the planogram assignment. An auto copy strips it, so the target must recognise the shelf.
MAPPED, AUTO = "mapped", "auto"
COPY_MODES = (MAPPED, AUTO)

# The key that usually wraps the request.
WRAPPER_KEY = "_raw_data"

# Top-level request keys that a copy always sets, always drops, or drops only in auto mode.
SET_KEYS = ("store", "files", "captured_at")
DROPPED_KEYS = ("task_id", "id", "created_at", "updated_at")
AUTO_DROPPED_KEYS = (
    "category_id",
    "section_id",
    "store_planogram",
    "aisle",
    "replace_id",
)


def _build_unwrap_steps() -> tuple[Step, Step]:
    raw_json = col("provided_values")
    shape = col("_shape")
    shape_expr = (
        when(has_object("_document", WRAPPER_KEY), "raw_data")
        .when(value_at("_document", WRAPPER_KEY).isNotNull(), "invalid_raw_data")
        .when(has_object("_document"), "top_level")
        .when(raw_json.isNull() | (stripped(raw_json) == "null"), "no_payload")
        .otherwise("invalid_payload")
    )
    is_wrapped = shape == "raw_data"
    is_top_level = shape == "top_level"
    body_columns = {
        "body": when(is_wrapped, object_at("_document", WRAPPER_KEY)).when(
            is_top_level, object_at("_document")
        ),
        "body_source": when(is_wrapped | is_top_level, shape),
        "mapped_problem": when(~(is_wrapped | is_top_level), shape),
        "auto_problem": when(is_top_level, "invalid_raw_data").when(~is_wrapped, shape),
    }
    return {"_shape": shape_expr}, body_columns


def with_request_body(scans: DataFrame) -> DataFrame:
    """Extract the request body from `provided_values`.

    Adds `body` (the wrapped request if there is a wrapper, else the whole value; null unless it is a JSON object),
    `body_source`, and `mapped_problem` and `auto_problem`, which give the reason the request is invalid for that mode.
    """
    parsed, (shape_step, body_step) = (
        with_parsed_json(scans, "_document", "provided_values"),
        _build_unwrap_steps(),
    )
    return (
        parsed.withColumns(shape_step)
        .withColumns(body_step)
        .drop("_document", "_shape")
    )


def read_request_bodies(
    scans: DataFrame, columns: Sequence[str], *steps: Step
) -> DataFrame:
    """Materialize the selected `columns` of `with_request_body` and any extra `steps` in one pass over the requests."""
    return read_documents(
        scans, "_document", "provided_values", columns, *_build_unwrap_steps(), *steps
    )


def is_dropped(key: Column, copy_mode: Column) -> Column:
    """Return whether the given copy mode drops the key."""
    return key.isin(*DROPPED_KEYS) | (
        (copy_mode == AUTO) & key.isin(*AUTO_DROPPED_KEYS)
    )


def is_kept(key: Column, copy_mode: Column) -> Column:
    """Return whether the given copy mode passes the key through unchanged."""
    return ~(key.isin(*SET_KEYS) | is_dropped(key, copy_mode))


def classify_key(key: Column) -> Column:
    """Classify a key by how copies handle it: set, dropped, dropped_in_auto or kept."""
    return (
        when(key.isin(*SET_KEYS), "set")
        .when(key.isin(*DROPPED_KEYS), "dropped")
        .when(key.isin(*AUTO_DROPPED_KEYS), "dropped_in_auto")
        .otherwise("kept")
    )


def build_copy_request(
    kept_json: Column, store: Column, files: Column, captured_at: Column
) -> Column:
    """Build a copy's request JSON: the new store, file ids and capture time, followed by the fields of `kept_json`."""
    new_json = to_json(
        struct(
            *(
                value.alias(key)
                for key, value in zip(SET_KEYS, (store, files, captured_at))
            )
        )
    )
    merged_json = concat(
        rtrim(new_json, lit("}")), lit(","), ltrim(kept_json, lit("{"))
    )
    return when(kept_json == "{}", new_json).otherwise(merged_json)


def with_store_pog_id(scans: DataFrame) -> DataFrame:
    """Replace the request with its store planogram id, `store_pog_id`, and materialize the result.

    An unwrapped request is used only if it has the key `store_planogram`. Zero and empty strings count as missing.
    """
    keys = ("store_planogram", "store_planogram_id")
    wrapped = has_object("_document", WRAPPER_KEY)
    unwrapped = value_at("_document", keys[0]).isNotNull()
    raw_ids = {
        f"_{key}": when(wrapped, value_at("_document", WRAPPER_KEY, key)).when(
            unwrapped, value_at("_document", key)
        )
        for key in keys
    }
    ids = (
        when(~to_json(col_name).isin("0", '""'), as_label(col(col_name)))
        for col_name in raw_ids
    )
    columns = [*scans.drop("provided_values").columns, "store_pog_id"]
    id_step = {"store_pog_id": coalesce(*ids)}
    return read_documents(
        scans, "_document", "provided_values", columns, raw_ids, id_step
    )
