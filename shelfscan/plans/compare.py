"""Compare source scans with their copies."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit

from shelfscan.operators import comparison, requests
from shelfscan.operators.joins import skew_join
from shelfscan.operators.logs import log_texts
from shelfscan.operators.mappings import current_mapping, resolve_picks, picked_pairs
from shelfscan.operators.reports import (
    NARROW_DETAILED_COLUMNS,
    detailed_facts,
    ordered_with_log_text,
)
from shelfscan.plans.result import JobResult, label_counts, logger
from shelfscan.session import run_concurrently
from shelfscan.sources.csv_files import checked_run_stamp, csv_path, write_csv
from shelfscan.sources.instance import Instance
from shelfscan.sources.scratch import materialize


def _details(instance: Instance) -> DataFrame:
    return detailed_facts(instance).selectExpr(
        *dict.fromkeys(NARROW_DETAILED_COLUMNS + comparison.ROW_ORDER)
    )


def _non_empty_rejects(**rejects: DataFrame) -> dict[str, DataFrame]:
    """Return the non-empty DataFrames of rejected input, logging a warning for each."""
    non_empty = {name: rows for name, rows in rejects.items() if not rows.isEmpty()}
    for name in non_empty:
        logger.warning("comparison: the runs in %s are left out", name)
    return non_empty


def _invalid_picks(picks: DataFrame) -> DataFrame:
    return picks.filter("problem IS NOT NULL").select("run_id", "token", "problem")


@dataclass(frozen=True)
class _ComparisonJob:
    """A comparison between a source and a target instance, with its output location and report options."""

    source: Instance
    target: Instance
    folder: str
    run_stamp: str
    extended: bool
    details_by_run: bool

    def _side_reports(
        self, scans: DataFrame, details: Sequence[DataFrame]
    ) -> dict[str, DataFrame]:
        run_key = ["run_id"] if self.details_by_run else []
        reports = {}
        text_cache = {}
        for side, instance, rows in zip(
            comparison.SIDES, (self.source, self.target), details
        ):
            if instance not in text_cache:
                text_cache[instance] = log_texts(
                    instance.majority_logs, rows.select("majority_v2_id")
                )
            side_rows = skew_join(
                rows,
                scans.selectExpr(*run_key, f"{side}_scan_id AS scan_id").distinct(),
                "scan_id",
                "inner",
            )
            reports[f"{side}_scandetails"] = ordered_with_log_text(
                side_rows.select(*run_key, *NARROW_DETAILED_COLUMNS),
                text_cache[instance],
                [*run_key, "scan_id", "section_id"],
            )
        return reports

    def run(
        self, scans: DataFrame, pair_fn: Callable[[DataFrame], DataFrame], rejects: dict
    ) -> JobResult:
        """Compare the pairs from `pair_fn(target_details)` and write the reports. `scans` must be materialized."""
        details = comparison.build_sides(scans, self.source, self.target, _details)
        rows, side_reports = run_concurrently(
            self.source.spark,
            lambda: materialize(
                comparison.compare(pair_fn(details[1]), *details, self.extended),
                "comparison",
            ),
            dict if self.extended else partial(self._side_reports, scans, details),
        )
        analysis = rows.orderBy("run_id", "source_scan_id", "source_section_id")
        reports = rejects | {"analysis_with_comments": analysis} | side_reports
        if not self.extended:
            reports["analysis_with_comments"] = analysis.withColumnRenamed(
                "mav2_map_by", "MAv2_Map_by"
            )
            reports["analysis_with_comments_highlighted"] = comparison.with_highlight(
                reports["analysis_with_comments"]
            )

        writes = (
            partial(
                write_csv, reports[name], csv_path(self.folder, name, self.run_stamp)
            )
            for name in reports
        )
        totals, *paths = run_concurrently(
            self.source.spark, partial(label_counts, rows, "comment"), *writes
        )
        return JobResult(
            rows, totals, dict(zip(reports, paths)), reports=reports
        ).logged("comparison")

    def run_on_chosen(
        self, sources: DataFrame, targets: DataFrame, mapping: DataFrame, rejects: dict
    ) -> JobResult:
        """Compare scans given as (`run_id`, scan id) DataFrames. Null, duplicate and unknown ids are ignored."""

        def filter_existing(
            ids: DataFrame, instance: Instance, id_column: str
        ) -> DataFrame:
            existing_ids = ids.toDF("run_id", "id").join(
                instance.scans, "id", "left_semi"
            )
            return materialize(
                existing_ids.select("run_id", col("id").alias(id_column)).distinct(),
                "chosen",
            )

        sources = filter_existing(sources, self.source, "source_scan_id")
        targets = filter_existing(targets, self.target, "target_scan_id")
        scans = sources.unionByName(targets, allowMissingColumns=True)
        return self.run(
            scans,
            lambda _: comparison.pair_selected_scans(sources, targets, mapping),
            rejects,
        )


def compare_scans(
    source: Instance,
    target: Instance,
    mapping_lines: DataFrame,
    folder: str,
    run_stamp: str | None = None,
    extended: bool = False,
    stand_in: bool = True,
    details_by_run: bool = False,
    picking_runs: DataFrame | None = None,
) -> JobResult:
    """Compare the copies of all runs in `mapping_lines` (`scan_mappings` schema). Totals are counts per verdict.

    Writes `analysis_with_comments`, a highlighted version with each verdict's colour, and the detailed reports
    `source_scandetails` and `target_scandetails`; with `details_by_run` these repeat a scan for each of its runs.
    The `extended` comparison has more columns and different verdicts, and writes only the analysis.
    A source scan without a copy falls back to another copy from the same run, unless `stand_in` is False.
    With `picking_runs` (columns `run_id` and `picks`), only picked targets are compared; invalid picks are reported.
    """
    job = _ComparisonJob(
        source, target, folder, checked_run_stamp(run_stamp), extended, details_by_run
    )
    mapping, rejects = current_mapping(mapping_lines), {}
    if picking_runs is not None:
        picks = materialize(resolve_picks(picking_runs, mapping_lines), "picks")
        mapping, rejects = picked_pairs(mapping, picks), _non_empty_rejects(
            bad_picks=_invalid_picks(picks)
        )
    mapping = materialize(mapping, "mapping")

    def build_pairs(target_details: DataFrame) -> DataFrame:
        pairs = comparison.with_matched(mapping, target_details)
        return comparison.with_fallback_target(pairs) if stand_in else pairs

    return job.run(mapping, build_pairs, rejects)


def _resolve_targets(
    runs: DataFrame, mapping_lines: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return each run's picked targets (all of its mapped targets if `picks` is null) and the invalid picks."""
    picks = materialize(resolve_picks(runs, mapping_lines), "picks")
    mapped = skew_join(
        current_mapping(mapping_lines),
        runs.filter("picks IS NULL").select("run_id"),
        "run_id",
        "left_semi",
    )
    targets = (
        rows.select("run_id", "target_scan_id")
        for rows in (picks.filter("selection_ok"), mapped)
    )
    return DataFrame.union(*targets), _invalid_picks(picks)


def compare_requests(
    source: Instance,
    target: Instance,
    mapping_lines: DataFrame,
    runs: DataFrame,
    folder: str,
    run_stamp: str | None = None,
) -> JobResult:
    """Compare the requested scans with the selected targets for each run in `runs` (`copy_runs` schema).

    The mapping is used only for pairing. A source whose copy is not selected falls back to the run's lowest selected
    target id, and a run with no targets produces only source details. Rejected requests and invalid picks are written
    out with their reasons. The reports are the same as for `compare_scans`, and each includes `run_id`.
    """
    job = _ComparisonJob(
        source,
        target,
        folder,
        checked_run_stamp(run_stamp),
        extended=False,
        details_by_run=True,
    )
    sources = requests.accepted_runs(runs).select("run_id", explode("ids"))
    targets, invalid_picks = _resolve_targets(runs, mapping_lines)
    targets = skew_join(
        targets, requests.accepted_runs(runs).select("run_id"), "run_id", "left_semi"
    )
    rejects = _non_empty_rejects(
        rejected_requests=requests.rejected_runs(runs), bad_picks=invalid_picks
    )
    return job.run_on_chosen(sources, targets, current_mapping(mapping_lines), rejects)


def compare_listed(
    source: Instance,
    target: Instance,
    mapping_lines: DataFrame,
    source_ids: Sequence[int],
    folder: str,
    target_ids: Sequence[int] | None = None,
    picks: str | None = None,
    run_id: int = 0,
    run_stamp: str | None = None,
) -> JobResult:
    """Compare one run like `compare_requests`, using `target_ids`, `picks` or, by default, all its mapped targets."""
    if target_ids is not None and picks is not None:
        raise ValueError("give either target ids or picks")
    job = _ComparisonJob(
        source,
        target,
        folder,
        checked_run_stamp(run_stamp),
        extended=False,
        details_by_run=False,
    )
    run_columns = {
        "run_id": lit(run_id).cast("bigint"),
        "picks": lit(picks).cast("string"),
    }
    run = source.spark.range(1).withColumns(run_columns)
    lines = mapping_lines.filter(col("run_id") == run_id)

    def explode_ids(ids: Sequence[int]) -> DataFrame:
        return run.select("run_id", explode(lit(list(ids)).cast("array<bigint>")))

    resolved_targets, invalid_picks = _resolve_targets(run, lines)
    targets = resolved_targets if target_ids is None else explode_ids(target_ids)
    return job.run_on_chosen(
        explode_ids(source_ids),
        targets,
        current_mapping(lines),
        _non_empty_rejects(bad_picks=invalid_picks),
    )
