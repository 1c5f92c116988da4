"""The result type returned by jobs."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Row

logger = logging.getLogger("shelfscan")


def label_counts(rows: DataFrame, column: str) -> dict[str, int]:
    """Count the rows per non-null value of a low-cardinality column, such as status or verdict."""
    return dict(sorted(rows.groupBy(column).count().dropna().collect()))


@dataclass(frozen=True)
class JobResult:
    """A job's `rows`, its control `totals`, the paths of its `outputs`, and a `preview` of a few rows.

    A job that writes multiple reports also returns each report's DataFrame in `reports`.
    """

    rows: DataFrame
    totals: Mapping[str, float]
    outputs: Mapping[str, str] = field(default_factory=dict)
    preview: Sequence[Row] = ()
    reports: Mapping[str, DataFrame] = field(default_factory=dict)

    def logged(self, job_name: str) -> JobResult:
        """Log the totals, outputs and preview to the `shelfscan` logger and return `self`."""
        logger.info(
            "%s: %s",
            job_name,
            ", ".join(f"{name}={value}" for name, value in self.totals.items()),
        )
        for name, path in self.outputs.items():
            logger.info("%s: wrote %s to %s", job_name, name, path)
        for row in self.preview:
            logger.info(
                "%s: %s",
                job_name,
                ", ".join(f"{name}={value}" for name, value in row.asDict().items()),
            )
        return self
