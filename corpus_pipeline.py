"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes the Spark session, the previous stage's output, and the input table directory. Every stage accepts
empty input, processes text of any length without truncation, and preserves all columns of the rows it retains.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfscan.llm import mixing
from shelfscan.llm.decontamination import drop_contaminated
from shelfscan.llm.near_duplicates import drop_near_duplicates
from shelfscan.llm.quality import drop_low_quality
from shelfscan.llm.queries import SHARDS, SOURCE_WEIGHTS, new_sharded_corpus, read_table
from shelfscan.sources.scratch import materialize_result


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, and sources in which most documents fail.

    Null or empty text is dropped as too short. Documents with a null source are evaluated individually, and duplicate
    rows get the same result.
    """
    return drop_low_quality(docs, col("source"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest ID in each group (nulls last).

    Duplicate rows collapse to a single row, as do all documents with null or empty text.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage.

    Each row is evaluated on its own text, regardless of ID, so rows with null or empty text are kept.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample sources to their target weights. A document sampled twice produces two rows.

    Null is treated as a separate source, null or empty text has zero size, and duplicate rows count individually.
    """
    weights = mixing.cyclic_weights(docs, SOURCE_WEIGHTS)
    return mixing.mix_sources(
        docs, weights, mixing.word_count(), mixing.plain_text_quality()
    )


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write shards of roughly equal byte size and return their rows with `shard` and `position` columns.

    These columns, along with `virtual_slot` and `slot_position`, overwrite existing columns of the same name. All rows
    are retained, including those with null or empty values, and copies of a document are assigned to different slots.
    """
    return new_sharded_corpus(spark).write(docs, SHARDS)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result in the shared directory for the next stage to read."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_result(spark, partial(stage, spark, docs, sf_dir), name)
    return docs
