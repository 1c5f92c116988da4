"""Corpus operators configured with production settings. Each query takes a Spark session and a table directory."""

from __future__ import annotations

import os
import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, lit, sha2, size

from shelfscan.llm import language_model, mixing, warc
from shelfscan.llm.decontamination import with_benchmark_overlap
from shelfscan.llm.main_text.extraction import train_extractor, with_main_text
from shelfscan.llm.manifest import Manifest, write_manifest
from shelfscan.llm.near_duplicates import near_duplicate_classes
from shelfscan.llm.packing import pack_sequences, explode_pieces
from shelfscan.llm.pseudonyms import pseudonymize
from shelfscan.llm.quality import evaluate_documents
from shelfscan.llm.search import rank_documents
from shelfscan.llm.sharding import DEFAULT_SLOTS, ShardedCorpus, record_size
from shelfscan.llm.substrings import remove_repeated_passages
from shelfscan.llm.tables import text_or_empty
from shelfscan.sources.instance import table_path
from shelfscan.sources.scratch import scratch_path

SOURCE_WEIGHTS = (5, 2, 1)
SHARDS = 16
FOLDS, HELD_OUT_FOLD = 7, 2
MANIFEST_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
TOKENIZER_FILE = "byte_bpe_50k.json"

# Number of virtual slots in a new corpus. The default suits 1 TB; use 1048576 for 100 TB.
SLOTS_SETTING = "spark.shelfscan.sharding.slots"

# The pages table has no capture timestamp, so use a fixed one to keep reruns deterministic.
CAPTURE_DATE = "1970-01-01T00:00:00Z"

# If unset, pseudonymization falls back to a publicly known demo key, which provides no protection.
PSEUDONYM_KEY_SETTING = "spark.shelfscan.pseudonym.secret"
_DEMO_KEY = "demonstration"


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read a corpus table with all of its columns."""
    return spark.read.parquet(table_path(location, name))


def new_sharded_corpus(spark: SparkSession) -> ShardedCorpus:
    """Create an empty corpus in the shared scratch directory, using the slot count from the session config."""
    return ShardedCorpus(
        spark,
        scratch_path(spark, "shards"),
        int(spark.conf.get(SLOTS_SETTING, str(DEFAULT_SLOTS))),
    )


def near_duplicates(spark: SparkSession, location: str) -> DataFrame:
    """Label each document with the lowest id among its exact and near duplicates."""
    return near_duplicate_classes(read_table(spark, location, "documents"))


def host_quality(spark: SparkSession, location: str) -> DataFrame:
    """Evaluate each document against the quality rules and the failure rate of its source."""
    return evaluate_documents(
        read_table(spark, location, "documents"), col("source")
    ).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            "kept",
        ),
        *("rule_failed", "host", "host_rate", "host_rejected"),
    )


def page_texts(spark: SparkSession, location: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = read_table(spark, location, "pages")
    return with_main_text(pages, train_extractor(pages)).select(
        "page_id", "url", "text", "n_chars"
    )


def shard_listing(spark: SparkSession, location: str) -> DataFrame:
    """Write the documents to shards of similar byte size, and return each document's location, size and checksum."""
    return (
        new_sharded_corpus(spark)
        .write(read_table(spark, location, "documents"), SHARDS)
        .select(
            "doc_id",
            record_size().alias("size"),
            crc32(text_or_empty()).alias("text_crc32"),
            lit("bytes").alias("law"),
            "shard",
            col("position").alias("slot"),
            lit(None).cast("int").alias("grown_shard"),
            "virtual_slot",
        )
    )


def archived_pages(spark: SparkSession, location: str) -> DataFrame:
    """Write the pages as WARC archives, then read them back and build a page index."""
    archives = warc.write_archives(
        read_table(spark, location, "pages"), scratch_path(spark, "warc"), CAPTURE_DATE
    )
    return warc.build_page_index(warc.read_archives(archives))


def source_mix(spark: SparkSession, location: str) -> DataFrame:
    """Compute how many words each document contributes to a weighted mix of the sources."""
    docs = read_table(spark, location, "documents")
    weights = mixing.cyclic_weights(docs, SOURCE_WEIGHTS)
    mixed = mixing.with_copy_counts(
        docs, weights, mixing.word_count(), mixing.plain_text_quality()
    )
    return mixed.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def repeated_passages(spark: SparkSession, location: str) -> DataFrame:
    """Remove passages that already appear in an earlier document."""
    return remove_repeated_passages(
        read_table(spark, location, "documents").select("doc_id", "text")
    )


def language_model_scores(spark: SparkSession, location: str) -> DataFrame:
    """Score all documents with a recurrent language model trained on all but the held-out fold."""
    docs = read_table(spark, location, "documents")
    held_out = language_model.is_held_out(FOLDS, HELD_OUT_FOLD)
    model = language_model.train_language_model(docs.filter(~held_out))
    train_tokens = lit(model.n_tokens).cast("bigint").alias("train_tokens")
    return language_model.score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def benchmark_overlap(spark: SparkSession, location: str) -> DataFrame:
    """For each document, count the words that overlap a benchmark passage and the benchmark items matched."""
    docs = with_benchmark_overlap(
        read_table(spark, location, "documents"),
        read_table(spark, location, "benchmark"),
    )
    return docs.select(
        *("doc_id", "n_words", "n_hit"),
        size("items").cast("bigint").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def pseudonymized_texts(spark: SparkSession, location: str) -> DataFrame:
    """Replace PII with pseudonyms that are consistent across documents."""
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, _DEMO_KEY)
    if key == _DEMO_KEY:
        warnings.warn(
            f"{PSEUDONYM_KEY_SETTING} is not set, so anyone can undo these pseudonyms",
            stacklevel=2,
        )
    return pseudonymize(
        read_table(spark, location, "documents").select("doc_id", "text"), key
    )


def benchmark_search(spark: SparkSession, location: str) -> DataFrame:
    """Return the top 10 documents for each benchmark item, ranked by BM25."""
    return rank_documents(
        read_table(spark, location, "documents"),
        read_table(spark, location, "benchmark"),
    )


def packed_pieces(
    spark: SparkSession, location: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Pack the documents into training sequences, and return each piece's location and token id checksum.

    The tokenizer is loaded from `tokenizer_folder`, which defaults to the `TOKENIZER_DIR` environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return explode_pieces(
        pack_sequences(read_table(spark, location, "documents"), tokenizer_path)
    ).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def document_manifest(spark: SparkSession, location: str) -> Manifest:
    """Write a Merkle manifest of the documents, with one subtree root per language, for verifying later copies."""
    docs = read_table(spark, location, "documents")
    return write_manifest(
        docs, scratch_path(spark, "manifest"), MANIFEST_FIELDS, group="lang"
    )
