"""Access to the tables of a database instance as DataFrames with declared schemas."""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from shelfscan.session import configure_session
from shelfscan.sources.schemas import FILE_STORE_SCHEMA, INSTANCE_TABLES, TABLES


class SchemaError(ValueError):
    """Raised when a stored table is missing or does not match its declared schema."""


def table_path(location: str, name: str) -> str:
    """Return a table's path in an instance folder. It may point to a single Parquet file or a folder."""
    return posixpath.join(location, f"{name}.parquet")


def resolve_stored_table(name: str) -> tuple[str, str]:
    """Resolve a logical table name to its physical table name and read schema."""
    return (
        ("image_files", FILE_STORE_SCHEMA)
        if name == "file_store"
        else (name, TABLES[name])
    )


def read_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read exactly the declared columns of a Parquet table, regardless of its partitioning."""
    read_schema = StructType.fromDDL(schema)
    return spark.read.schema(read_schema).parquet(path).selectExpr(*read_schema.names)


def parquet_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer that checks the page size sooner when there are binary columns.

    By default, Parquet would buffer 100 images before checking whether a page is full.
    """
    has_binary = any(dtype == "binary" for _, dtype in rows.dtypes)
    return (
        rows.write.option("parquet.page.size.row.check.min", 1)
        if has_binary
        else rows.write
    )


def conform_to_schema(rows: DataFrame, schema: str) -> DataFrame:
    """Select, reorder and cast the columns of `rows` to match `schema`."""
    fields = StructType.fromDDL(schema)
    return rows.selectExpr(
        *(f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}" for f in fields)
    )


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame. `limit(0)` lets the optimizer eliminate joins against it."""
    return spark.createDataFrame([], schema).limit(0)


def verify_tables(
    spark: SparkSession, location: str, names: Iterable[str] = INSTANCE_TABLES
) -> None:
    """Raise `SchemaError` on the first missing table, missing column or type mismatch. Extra columns are allowed."""
    for name in names:
        try:
            actual_types = dict(spark.read.parquet(table_path(location, name)).dtypes)
        except AnalysisException as error:
            raise SchemaError(f"table {name} is absent from {location}") from error
        for field in StructType.fromDDL(TABLES[name]):
            expected_type = field.dataType.simpleString()
            if field.name not in actual_types:
                raise SchemaError(f"column {name}.{field.name} is absent")
            if actual_types[field.name] != expected_type:
                raise SchemaError(
                    f"column {name}.{field.name} is {actual_types[field.name]}, expected {expected_type}"
                )


def _table(name: str) -> property:
    return property(lambda instance: instance.table(name), doc=f"The `{name}` table.")


class Instance:
    """A collection of named tables. Tables are loaded lazily, so a job requires only the ones it reads.

    `file_store` is `image_files` plus its index columns.
    """

    scans = _table("scans")
    scan_files = _table("scan_files")
    image_files = _table("image_files")
    file_store = _table("file_store")
    realogram_bays = _table("realogram_bays")
    compliance_reports = _table("compliance_reports")
    daily_compliance = _table("daily_compliance")
    majority_logs = _table("majority_logs")
    planograms = _table("planograms")
    store_planograms = _table("store_planograms")
    master_data = _table("master_data")
    copy_runs = _table("copy_runs")
    scan_mappings = _table("scan_mappings")

    def __init__(self, spark: SparkSession, open_table: Callable[[str], DataFrame]):
        self.spark = configure_session(spark)
        self._open_table = open_table
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def open(cls, spark: SparkSession, location: str, verify: bool = False) -> Instance:
        """Open an instance from a folder of Parquet tables. With `verify`, validate each schema on first access."""

        def open_table(name: str) -> DataFrame:
            physical_name, schema = resolve_stored_table(name)
            if verify:
                verify_tables(spark, location, [physical_name])
            return read_parquet(spark, table_path(location, physical_name), schema)

        return cls(spark, open_table)

    def table(self, name: str) -> DataFrame:
        """Return a table as of its first access, so that all steps of a job see the same files."""
        if name not in self._opened:
            self._opened[name] = self._open_table(name)
        return self._opened[name]

    def refresh(self, name: str) -> DataFrame:
        """Reload a table to pick up new data."""
        self._opened.pop(name, None)
        return self.table(name)

    def reopened(self) -> Instance:
        """Return a new view of this instance that reloads each table on first access."""
        return Instance(self.spark, self._open_table)

    def with_tables(self, **tables: DataFrame) -> Instance:
        """Return a copy of this instance with the given tables replaced."""
        updated = Instance(
            self.spark,
            lambda name: tables[name] if name in tables else self._open_table(name),
        )
        updated._opened = self._opened | tables
        return updated

    def with_filter(
        self, filter_fn: Callable[[DataFrame], DataFrame], *names: str
    ) -> Instance:
        """Return a copy of this instance with `filter_fn` applied to the named tables, which still load lazily."""

        def open_table(name: str) -> DataFrame:
            return (
                filter_fn(self.table(name)) if name in names else self._open_table(name)
            )

        filtered = Instance(self.spark, open_table)
        filtered._opened = {
            name: table
            for name, table in self._opened.copy().items()
            if name not in names
        }
        return filtered
