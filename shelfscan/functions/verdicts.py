"""Verdict expressions that compare a source scan (`source_*` columns) with its copy (`target_*` columns)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import create_map, expr, lit, try_element_at, when

from shelfscan.functions.measures import is_higher

# Five-way verdict labels, most severe first.
WRONG_PLANOGRAM = "Wrong POG Name Mapping"
WRONG_SECTION = "Same POG Name but Different Section"
ADDITIONAL_SECTION = "Target Has Additional Section (Source Does Not)"
HIGHER_COMPLIANCE = "Target Has Higher POG% Than Source"
NO_ISSUES = "No Issues"

# Four-way verdict labels. This verdict also defaults to NO_ISSUES.
DIFFERENT_PLANOGRAM = "Different Store POG Mapped"
DIFFERENT_SECTION = "Different Section Mapped"
BETTER_MAPPING = "Better Mapping (Higher Target POG)"

# Highlight colour (name, RGB hex code) for each five-way verdict.
HIGHLIGHTS = {
    WRONG_PLANOGRAM: ("red", "FFCCCC"),
    WRONG_SECTION: ("orange", "FFE6CC"),
    ADDITIONAL_SECTION: ("yellow", "FFFFCC"),
    HIGHER_COMPLIANCE: ("blue", "CCE6FF"),
    NO_ISSUES: ("green", "CCFFCC"),
}


def names_match(col_name: str) -> Column:
    """Return whether the source and target names are equal. Null or empty names never match, even each other."""
    return expr(
        f"coalesce(source_{col_name} = target_{col_name} AND source_{col_name} != '', false)"
    )


def _target_is_higher() -> Column:
    return is_higher("target_pre_pog_percentage", "source_pre_pog_percentage")


def mapping_error() -> Column:
    """Return the verdict for a planogram or section mismatch between source and target, or null if both match."""
    return when(~names_match("planogram_name"), WRONG_PLANOGRAM).when(
        ~names_match("section_name"), WRONG_SECTION
    )


def is_mapping_error(verdict: Column) -> Column:
    """Return whether the verdict is one that `mapping_error` produces."""
    return verdict.isin(WRONG_PLANOGRAM, WRONG_SECTION)


def five_way_verdict() -> Column:
    """Return the label of the most severe difference between source and target."""
    return (
        mapping_error()
        .when(
            expr("target_is_additional_section AND NOT source_is_additional_section"),
            ADDITIONAL_SECTION,
        )
        .when(_target_is_higher(), HIGHER_COMPLIANCE)
        .otherwise(NO_ISSUES)
    )


def four_way_verdict() -> Column:
    """Return the extended comparison's verdict, which uses null-safe name equality and ignores additional sections."""
    return (
        when(
            expr("source_planogram_name IS DISTINCT FROM target_planogram_name"),
            DIFFERENT_PLANOGRAM,
        )
        .when(
            expr("source_section_name IS DISTINCT FROM target_section_name"),
            DIFFERENT_SECTION,
        )
        .when(_target_is_higher(), BETTER_MAPPING)
        .otherwise(NO_ISSUES)
    )


def highlight_columns(verdict: Column) -> dict[str, Column]:
    """Return the `colour` and `colour_hex` columns for a five-way verdict. Both are null for any other value."""

    def lookup_colour(index: int) -> Column:
        map_args = (
            lit(value)
            for label, colour in HIGHLIGHTS.items()
            for value in (label, colour[index])
        )
        return try_element_at(create_map(*map_args), verdict)

    return {"colour": lookup_colour(0), "colour_hex": lookup_colour(1)}
