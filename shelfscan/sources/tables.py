"""Parquet tables for appends and upserts. Writes never overwrite or delete files, so an interruption cannot lose rows.

All table types assume a single writer at a time.
"""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, pmod, shiftright, struct
from pyspark.sql.types import StructType

from shelfscan.operators.files import with_digest
from shelfscan.operators.joins import anti_join, skew_join
from shelfscan.sources import paths
from shelfscan.sources.instance import (
    conform_to_schema,
    empty_table,
    parquet_writer,
    read_parquet,
)
from shelfscan.sources.schemas import FILE_STORE_SCHEMA

# Number of versions between full snapshots of a keyed table. This limits how many folders a read has to merge.
SNAPSHOT_INTERVAL = 16

# Blocks of 2^12 consecutive IDs share a bucket, so the recent IDs that an update looks up span only a few buckets.
_BUCKETS, _BLOCK_BITS = 1024, 12

_VERSION_FOLDER_PATTERN = re.compile(
    r"(?P<number>[0-9]{12})-(?P<kind>change|snapshot)-[0-9a-f]+"
)


@dataclass(frozen=True)
class AppendTable:
    """An append-only Parquet table. Appends are not atomic, so an interrupted job can leave partial output."""

    spark: SparkSession
    path: str
    schema: str

    def read(self) -> DataFrame:
        """Return the current rows, or an empty DataFrame if the table does not exist yet."""
        if not paths.exists(self.spark, self.path):
            return empty_table(self.spark, self.schema)
        return read_parquet(self.spark, self.path, self.schema)

    @cached_property
    def _is_partitioned(self) -> bool:
        """Whether the table is partitioned.

        Cached because it requires a full file listing, which grows with each append, and appends never change it.
        """
        return paths.is_partitioned(self.spark, self.path)

    def append(self, rows: DataFrame) -> None:
        """Append rows, filling missing columns with nulls."""
        if self._is_partitioned:
            raise ValueError(
                f"cannot append to {self.path}: files beside its partition folders would never be read"
            )
        missing_cols = {
            name: lit(None)
            for name in StructType.fromDDL(self.schema).names
            if name not in rows.columns
        }
        writer = parquet_writer(
            conform_to_schema(rows.withColumns(missing_cols), self.schema)
        ).mode("append")
        # Commit files per task. A job-level commit would also pick up task output left behind by a crashed job,
        # creating duplicates.
        writer.option("mapreduce.fileoutputcommitter.algorithm.version", 2).parquet(
            self.path
        )

    def append_new(self, rows: DataFrame, key_cols: Sequence[str]) -> None:
        """Append rows whose key is not yet in the table. This is idempotent, even after a partial write."""
        self.append(anti_join(rows, self.read(), key_cols))


@dataclass(frozen=True)
class FileStore(AppendTable):
    """An image table with an embedded index.

    Each image's size and hash are written by the same task as two extra columns of the same Parquet file. Content and
    index therefore stay consistent if a job is interrupted, and reading the index does not load any image data.
    """

    schema: str = FILE_STORE_SCHEMA

    def append(self, rows: DataFrame) -> None:
        """Append images along with their size and hash."""
        super().append(with_digest(rows))


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table whose upserts atomically replace all rows for a key. Null is a valid key.

    Each upsert writes only the affected keys as a numbered version, which becomes visible once committed. Reads
    return the latest version of each key. If `found_by` names an ID column that is constant per key, each version
    is partitioned into buckets by that ID, and lookups read only the relevant buckets.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str]
    found_by: str | None = None

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally semi-joined to `matching`, whose columns must be constant per key."""
        folders = list(self._live_versions().values())
        rows = self._stored(
            folders if matching is None else self._buckets_for(matching, folders)
        )
        if matching is not None:
            rows = skew_join(rows, matching, matching.columns, "left_semi")
        return conform_to_schema(
            self._newest(rows) if len(folders) > 1 else rows.filter("NOT _cleared"),
            self.schema,
        )

    def replace(
        self,
        rows: DataFrame,
        clearing: DataFrame | None = None,
        version: int | None = None,
    ) -> None:
        """Upsert `rows`, replacing all stored rows for their keys, and delete any other keys listed in `clearing`.

        Streaming jobs pass the batch ID as `version`. The write is skipped unless `version` is newer than the latest.
        """
        live_versions = self._live_versions()
        latest_version = max(live_versions, default=-1)
        version = latest_version + 1 if version is None else version
        if version <= latest_version:
            return
        changes = conform_to_schema(rows, self.schema).withColumn(
            "_cleared", lit(False)
        )
        if clearing is not None:
            changes = changes.unionByName(
                clearing.selectExpr(*self.key, "true AS _cleared"),
                allowMissingColumns=True,
            )
        changes = changes.withColumn("_version", lit(version).cast("bigint"))
        kind = "change"
        if len(live_versions) >= SNAPSHOT_INTERVAL:
            changes = self._newest(
                self._stored(list(live_versions.values())).unionByName(changes)
            )
            kind = "snapshot"
        writer = changes.write
        if self.found_by:
            writer = (
                changes.withColumn("bucket", self._bucket())
                .hint("rebalance", "bucket")
                .write.partitionBy("bucket")
            )
        writer.parquet(
            posixpath.join(self.path, f"{version:012d}-{kind}-{uuid.uuid4().hex}")
        )

    def _bucket(self) -> Column:
        return coalesce(
            pmod(shiftright(self.found_by, _BLOCK_BITS), lit(_BUCKETS)), lit(_BUCKETS)
        )

    def _buckets_for(
        self, matching: DataFrame, folders: Sequence[str]
    ) -> Sequence[str]:
        if self.found_by not in matching.columns:
            return folders
        bucket_ids = ",".join(
            str(bucket)
            for (bucket,) in matching.select(self._bucket()).distinct().collect()
        )
        # Versions written without buckets must be read in full.
        unbucketed = [
            folder
            for folder in folders
            if paths.list_matching_paths(self.spark, folder, "part-*")
        ]
        return unbucketed + [
            path
            for folder in folders
            for path in paths.list_matching_paths(
                self.spark, folder, f"bucket={{{bucket_ids}}}"
            )
        ]

    def _live_versions(self) -> dict[int, str]:
        """Return the committed version folders from the latest snapshot onwards, keyed by version number."""
        versions = {}
        for name in paths.iter_names_descending(self.spark, self.path):
            match = _VERSION_FOLDER_PATTERN.fullmatch(name)
            folder = posixpath.join(self.path, name)
            if match and paths.is_write_complete(self.spark, folder):
                versions[int(match["number"])] = folder
                if match["kind"] == "snapshot":
                    break
        return versions

    def _stored(self, folders: Sequence[str]) -> DataFrame:
        schema = f"{self.schema}, _cleared boolean, _version bigint"
        if not folders:
            return empty_table(self.spark, schema)
        return self.spark.read.schema(schema).parquet(
            *folders, recursiveFileLookup=True
        )

    def _newest(self, rows: DataFrame) -> DataFrame:
        keyed = rows.withColumn("_key", struct(*self.key))
        latest_versions = keyed.groupBy("_key").agg(F.max("_version").alias("_version"))
        return skew_join(
            keyed.filter("NOT _cleared"),
            latest_versions,
            ["_key", "_version"],
            "left_semi",
        ).drop("_key")
