"""Operators for mapping files, which record the target scan that a run created from each source scan."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    desc,
    expr,
    posexplode,
    struct,
    when,
)

from shelfscan.functions.id_lists import (
    INTEGER_PATTERN,
    UNSIGNED_PATTERN,
    integer_value,
    pieces,
)
from shelfscan.operators.joins import skew_join, with_flag
from shelfscan.operators.ranking import first_per_group, with_ordinal
from shelfscan.sources.scratch import materialize

# Mapping file name prefixes. The initial mapping lists requested scans; the others list completed copies.
INITIAL_MAPPING = "initial_scan_mapping"
MAPPING = "scan_mapping"
UPDATED_MAPPING = "scan_mapping_updated"

PAIR_COLUMNS = ("run_id", "source_scan_id", "target_scan_id")


def _with_current_file(lines: DataFrame) -> DataFrame:
    """Add each run's `current_file`, preferring files that record copies, then the latest, with ties broken by name."""
    precedence = struct(
        col("file_name").startswith(MAPPING).alias("has_copies"),
        "written_at",
        "file_name",
    )
    current_files = lines.groupBy("run_id").agg(
        F.max(precedence)["file_name"].alias("current_file")
    )
    return skew_join(lines, current_files, "run_id", "inner")


def current_mapping(lines: DataFrame) -> DataFrame:
    """Return one row per run and source scan across all of the run's files, with status `mapped` or `pending`.

    The target comes from the source's last line in the run's current file. Targets in other files are ignored.
    """
    sources = _with_current_file(lines).filter("source_scan_id IS NOT NULL")
    targets = sources.groupBy("run_id", "source_scan_id", "current_file").agg(
        expr(
            "max_by(target_scan_id, if(file_name = current_file, line_no, NULL)) AS target_scan_id"
        )
    )
    return targets.selectExpr(
        *PAIR_COLUMNS,
        "if(target_scan_id IS NULL, 'pending', 'mapped') AS status",
        "current_file AS file_name",
    )


def mapped_pairs(lines: DataFrame) -> DataFrame:
    """Return the run, source and target ids of the current mapping rows that have a target."""
    return (
        current_mapping(lines)
        .filter("target_scan_id IS NOT NULL")
        .select(*PAIR_COLUMNS)
    )


def initial_mapping(scans: DataFrame) -> DataFrame:
    """Build a mapping line with a null target for each `scan_id`."""
    return scans.selectExpr(
        "scan_id AS source_scan_id",
        "bigint(NULL) AS target_scan_id",
        "* EXCEPT (scan_id)",
    )


def with_line_status(lines: DataFrame) -> DataFrame:
    """Drop blank lines and label the others `mapped` (with a target) or `pending`."""
    non_blank = lines.dropna(how="all", subset=["source_scan_id", "target_scan_id"])
    return non_blank.selectExpr(
        "*", "if(target_scan_id IS NULL, 'pending', 'mapped') AS status"
    )


def get_latest_copies(lines: DataFrame) -> DataFrame:
    """Return the latest line with a target for each source scan, across all files and runs."""
    newest_first = [
        desc(column) for column in ("written_at", "run_id", "file_name", "line_no")
    ]
    return first_per_group(
        lines.dropna(subset=["source_scan_id", "target_scan_id"]),
        ["source_scan_id"],
        newest_first,
    )


def mapping_conflicts(
    pairs: DataFrame, source_scans: DataFrame, target_scans: DataFrame
) -> DataFrame:
    """Return pairs that would invalidate a comparison: unknown scans, self-mappings and targets with multiple sources."""
    source_counts = pairs.groupBy("target_scan_id").agg(
        count_distinct("source_scan_id").alias("target_sources")
    )
    return (
        skew_join(pairs, source_counts, "target_scan_id", "inner")
        .transform(
            with_flag, "known_target", target_scans.selectExpr("id AS target_scan_id")
        )
        .transform(
            with_flag, "known_source", source_scans.selectExpr("id AS source_scan_id")
        )
        .selectExpr(
            *PAIR_COLUMNS,
            "NOT known_source AS unknown_source",
            "NOT known_target AS unknown_target",
            "source_scan_id = target_scan_id AS self_mapped",
            "target_sources",
        )
        .filter("unknown_source OR unknown_target OR self_mapped OR target_sources > 1")
    )


def pending_scans(requested: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return requested scans with no copy recorded in their own run, flagging those copied in another run."""
    copied = pairs.selectExpr("run_id", "source_scan_id AS scan_id")
    pending = requested.join(copied, ["scan_id", "run_id"], "left_anti")
    flagged = with_flag(pending, "copied_in_other_run", copied.select("scan_id"))
    return flagged.select("run_id", "scan_id", "batch", "copied_in_other_run")


def _numbered_targets(lines: DataFrame) -> DataFrame:
    """Return the targets in each run's current file, numbered in line order."""
    mapped_lines = _with_current_file(lines).filter(
        "file_name = current_file AND target_scan_id IS NOT NULL"
    )
    deduplicated = materialize(
        mapped_lines.select("run_id", "line_no", "target_scan_id").distinct(), "choices"
    )
    return with_ordinal(deduplicated, "position", ["line_no"], within=["run_id"])


def resolve_picks(runs: DataFrame, lines: DataFrame) -> DataFrame:
    """Resolve each run's `picks` against its current file: unsigned integers are positions, signed ones target ids."""
    runs_with_picks = runs.filter("picks IS NOT NULL")
    token = col("token")
    picks = runs_with_picks.select(
        "run_id", posexplode(pieces("picks")).alias("index", "token")
    ).withColumns(
        {
            "kind": when(token.rlike(UNSIGNED_PATTERN), "position").when(
                token.rlike(INTEGER_PATTERN), "id"
            ),
            "value": integer_value(token),
        }
    )
    valid_picks = _numbered_targets(
        lines.join(runs_with_picks.select("run_id"), "run_id", "left_semi")
    ).selectExpr(
        "run_id",
        "stack(2, 'position', position, 'id', target_scan_id) AS (kind, value)",
        "target_scan_id",
    )
    resolved = skew_join(picks, valid_picks.distinct(), ["run_id", "kind", "value"])
    invalid_runs = resolved.filter("target_scan_id IS NULL").select("run_id")
    return with_flag(resolved, "spoilt", invalid_runs).selectExpr(
        "run_id",
        "index + 1L AS pick_no",
        "token",
        "target_scan_id",
        """CASE WHEN target_scan_id IS NOT NULL THEN NULL WHEN kind = 'position' THEN 'bad_position'
                WHEN kind = 'id' THEN 'not_in_mapping' ELSE 'not_integer' END AS problem""",
        "NOT spoilt AS selection_ok",
    )


def picked_pairs(mapping: DataFrame, picks: DataFrame) -> DataFrame:
    """Filter a current mapping to the targets selected by `resolve_picks`, excluding runs with any invalid pick."""
    selected_targets = (
        picks.filter("selection_ok").select("run_id", "target_scan_id").distinct()
    )
    return skew_join(
        mapping, selected_targets, ["run_id", "target_scan_id"], "left_semi"
    )


def file_history(lines: DataFrame) -> DataFrame:
    """Return each mapping file's write time, line counts by status, and whether it is its run's current file."""
    return (
        _with_current_file(lines.distinct())
        .groupBy("run_id", "file_name")
        .agg(
            expr("max(written_at) AS written_at"),
            expr("count(target_scan_id) AS mapped_lines"),
            expr(
                "count_if(target_scan_id IS NULL AND source_scan_id IS NOT NULL) AS pending_lines"
            ),
            expr(
                "count_if(target_scan_id IS NULL AND source_scan_id IS NULL) AS blank_lines"
            ),
            expr("bool_or(file_name = current_file) AS is_current"),
        )
    )
