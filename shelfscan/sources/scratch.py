"""Intermediate tables stored in the cluster's shared checkpoint folder, so that they survive executor loss."""

from __future__ import annotations

import posixpath
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark.sql import DataFrame, SparkSession

from shelfscan.sources.instance import parquet_writer
from shelfscan.sources.paths import resolve_path

# Paths of the tables and folders created in the innermost `scratch_scope`.
_scoped_paths: ContextVar[list[str]] = ContextVar("made_in_scope")


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="shelfscan-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in this Spark application's subfolder of the shared checkpoint folder."""
    app_folder = f"shelfscan-{spark.sparkContext.applicationId}"
    return posixpath.join(
        _shared_folder(spark), app_folder, f"{label}-{uuid.uuid4().hex}"
    )


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a `scratch_path` that is deleted when the enclosing `scratch_scope` exits."""
    path = scratch_path(spark, label)
    _scoped_paths.get([]).append(path)
    return path


def materialize(
    rows: DataFrame,
    label: str,
    spark: SparkSession | None = None,
    partition_by: str | None = None,
) -> DataFrame:
    """Write `rows` to a scratch table and read it back using `spark`, which defaults to the DataFrame's session.

    Like `checkpoint()`, this truncates the lineage. Using Parquet also gives downstream steps column pruning
    and accurate size statistics, which Spark uses to decide whether to broadcast the result.
    """
    spark = spark or rows.sparkSession
    path = scratch_folder(spark, label)
    parquet_writer(rows).parquet(path, partitionBy=partition_by)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_sequentially(dfs: Iterable[DataFrame], label: str) -> DataFrame:
    """Materialize one or more DataFrames into a single scratch table by appending each in turn.

    Unlike a union, this needs only one DataFrame's broadcasts at a time.
    """
    path = None
    for df in dfs:
        path = path or scratch_folder(df.sparkSession, label)
        parquet_writer(df).parquet(path, mode="append")
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the paths that `materialize` and `scratch_folder` created inside the block.

    DataFrames backed by those paths cannot be read afterwards. Scratch tables created outside any scope are retained.
    """
    created_paths: list[str] = []
    token = _scoped_paths.set(created_paths)
    try:
        yield
    finally:
        _scoped_paths.reset(token)
        for path in created_paths:
            file_system, hadoop_path = resolve_path(spark, path)
            file_system.delete(hadoop_path, True)


def materialize_result(
    spark: SparkSession, build_fn: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialize the result of `build_fn` and delete the intermediate scratch tables it created."""
    outer_context = copy_context()
    with scratch_scope(spark):
        return outer_context.run(materialize, build_fn(), label)
