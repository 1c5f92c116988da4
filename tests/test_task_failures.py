"""Tests for Spark retries of tasks that fail after partially completing."""

from __future__ import annotations

from pyspark import TaskContext
from shelfscan.sources.tables import AppendTable
from tests.comparing import collect_sorted_tuples


def fail_first_attempt(df):
    """Return the rows unchanged, but fail each task's first attempt after it has yielded all its batches."""

    def yield_then_fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("failed by the test")

    return df.mapInArrow(yield_then_fail_once, df.schema)


def test_retried_tasks_append_each_row_exactly_once(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "id bigint")
    table.append(fail_first_attempt(spark.range(40, numPartitions=2)))
    assert sorted(collect_sorted_tuples(table.read())) == [(key,) for key in range(40)]
