"""Helpers for testing with small synthetic corpora."""

from __future__ import annotations

from collections.abc import Iterable
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Names that collide with the operators' temporary columns, plus one that needs quoting.
CLASHING_COLUMNS = (
    "row",
    "key",
    "node",
    "digest",
    "group",
    "host",
    "hash",
    "rank",
    "size",
    "n_words",
    "shard",
    "a.b",
)


def random_text(seed: int, n_words: int) -> str:
    """Generate text from random words, so that texts with different seeds share no word trigrams."""
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghijklmnoprstuéß", k=rng.randint(3, 9)))
        for _ in range(n_words)
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Return the text with `n_edits` randomly chosen words replaced."""
    words = text.split(" ")
    for index, word in zip(
        Random(seed).sample(range(len(words)), n_edits),
        random_text(-seed - 10**6, n_edits).split(),
    ):
        words[index] = word
    return " ".join(words)


def table(spark: SparkSession, ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from a DDL schema string and row tuples. Missing trailing values are null."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, "doc_id bigint, text string, source string", rows)


def pages(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, "page_id bigint, html string, url string", rows)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(f"own {name}") for name in CLASHING_COLUMNS})


def assert_input_columns_preserved(
    result: DataFrame, replaced: Iterable[str] = ()
) -> None:
    assert len(set(result.columns)) == len(result.columns)
    rows = result.collect()
    assert rows and all(
        row[name] == f"own {name}"
        for row in rows
        for name in set(CLASHING_COLUMNS) - set(replaced)
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
