"""Corpus sharding with a fixed number of virtual slots.

A record's hash permanently determines its slot, and its duplicate rows go to the following slots. Only the small
slot-to-shard map is adjusted, to balance shards by size. When the corpus grows or shards are added, a new version of
the map is created, and only the slots that move or whose rows have changed are rewritten.
"""

from __future__ import annotations

import heapq
import json
import posixpath
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    row_number,
    to_json,
    xxhash64,
)
from pyspark.sql.types import StructType

from shelfscan.llm.tables import (
    TASK_BYTES,
    low_disk_usage,
    shuffle_partition_count,
    text_or_empty,
    unwrap_rows,
    with_occurrence_number,
    wrap_rows,
)
from shelfscan.operators import sizes
from shelfscan.sources import paths
from shelfscan.sources.scratch import materialize

# Each slot is written by a single task, so choose enough slots for the eventual size of the corpus.
DEFAULT_SLOTS = 4096

# The entire slot map is collected to the driver and broadcast.
MAX_SLOTS = 2**20

# Slots are moved only while their shard exceeds the mean size by more than this fraction.
BALANCE_TOLERANCE = 0.005

# Besides each slot's shards and totals, the map tracks the version it is `stored_in` and a `checksum` of its rows.
# `n_records` counts the slot's rows that are the first occurrence of their record.
_TOTAL_COLUMNS = ("n_rows", "n_records", "n_bytes", "checksum")

# JSON timestamps default to millisecond precision, which would hide smaller changes from the checksum.
_TIMESTAMP_FORMAT_OPTIONS = dict.fromkeys(
    ("timestampFormat", "timestampNTZFormat"), "yyyy-MM-dd HH:mm:ss.SSSSSS"
)


def record_size() -> Column:
    """Return the UTF-8 byte length of `text`, plus one for a terminator. A null text has size 1."""
    return octet_length(text_or_empty()).cast("bigint") + 1


def assign_slots(
    slot_bytes: Sequence[int],
    n_shards: int,
    previous_shards: Sequence[int] | None = None,
) -> list[int]:
    """Assign each slot to a shard, balancing shard sizes while moving few slots from their `previous_shards`.

    An overloaded shard releases its largest slots that fit within its excess, and a removed shard releases all of its
    slots. Unassigned slots are then placed greedily, largest first, on the least-loaded shard.
    """
    shards = list(previous_shards) if previous_shards else [n_shards] * len(slot_bytes)
    loads = [0] * n_shards
    counts = [0] * n_shards
    mean = sum(slot_bytes) / n_shards
    for shard, size in zip(shards, slot_bytes):
        if shard < n_shards:
            loads[shard] += size
    unassigned = []
    for slot in sorted(range(len(shards)), key=lambda slot: -slot_bytes[slot]):
        shard, size = shards[slot], slot_bytes[slot]
        if shard >= n_shards:
            unassigned.append(slot)
        elif loads[shard] > mean * (1 + BALANCE_TOLERANCE) and 0 < size <= loads[
            shard
        ] - mean * (1 - BALANCE_TOLERANCE):
            loads[shard] -= size
            unassigned.append(slot)
        else:
            counts[shard] += 1

    load_heap = sorted(zip(loads, counts, range(n_shards)))
    for slot in unassigned:
        if slot_bytes[slot]:
            load, count, shards[slot] = load_heap[0]
            heapq.heapreplace(
                load_heap, (load + slot_bytes[slot], count + 1, shards[slot])
            )
        else:
            # Assign empty slots round-robin so that future records are evenly distributed.
            shards[slot] = slot % n_shards
    return shards


def assign_write_tasks(
    slot_bytes: Sequence[int], shards: Sequence[int], n_tasks: int
) -> list[int]:
    """Assign each slot to a write task, balancing by size. Slots go in shard order so each task writes few files."""
    tasks = [0] * len(shards)
    assigned_bytes = 0
    total_bytes = sum(slot_bytes) + 1
    for slot in sorted(range(len(shards)), key=shards.__getitem__):
        tasks[slot] = assigned_bytes * n_tasks // total_bytes
        assigned_bytes += slot_bytes[slot]
    return tasks


def _with_size_and_hashes(docs: DataFrame) -> DataFrame:
    """Wrap each row and add its `size`, its record `hash`, and a `checksum` over all its values."""
    hashed = wrap_rows(docs, hash=xxhash64("doc_id", "text"), size=record_size())
    non_text_json = to_json(
        col("row").dropFields("text"), {"timeZone": "UTC", **_TIMESTAMP_FORMAT_OPTIONS}
    )
    return hashed.withColumn(
        "checksum", xxhash64(lit(docs.schema.simpleString()), "hash", non_text_json)
    )


@dataclass(frozen=True)
class ShardedCorpus:
    """A sharded corpus stored as a directory of numbered versions. Concurrent writers are not supported.

    Each version contains a complete `slot_map` and a `shards` Parquet dataset, partitioned by shard, with the slots
    written in that version. The map is written last and commits the version. Versions are immutable and never deleted,
    so later versions can reuse their slots, and `read` loads each slot from the version recorded in the map.
    """

    spark: SparkSession
    folder: str
    n_slots: int = DEFAULT_SLOTS

    def _path(self, version: int, dataset: str) -> str:
        return posixpath.join(self.folder, f"{version:06d}", dataset)

    def _begun(self) -> list[int]:
        return [
            int(name)
            for name in paths.iter_names_descending(self.spark, self.folder)
            if name.isdecimal()
        ]

    def current_version(self) -> int | None:
        """Return the latest committed version, or None if there is none."""
        return next(
            (
                v
                for v in self._begun()
                if paths.is_write_complete(self.spark, self._path(v, "slot_map"))
            ),
            None,
        )

    def slot_map(self, version: int) -> DataFrame:
        """Read a version's slot map.

        Each `virtual_slot` has a `shard`, `previous_shard`, `n_rows`, `n_bytes`, `first_position` and `stored_in`.
        """
        return self.spark.read.parquet(self._path(version, "slot_map"))

    def _held_map(self, version: int | None) -> pd.DataFrame:
        if version is None:
            raise ValueError(f"{self.folder} has no finished version")
        slots = self.slot_map(version).toArrow().sort_by("virtual_slot").to_pandas()
        if len(slots) != self.n_slots:
            raise ValueError(
                f"{self.folder} has {len(slots)} slots, not {self.n_slots}"
            )
        return slots

    def _for_tasks(self, slots: pd.DataFrame, *columns: str) -> DataFrame:
        lookup = pa.Table.from_pandas(
            slots[["virtual_slot", *columns]], preserve_index=False
        )
        return broadcast(self.spark.createDataFrame(lookup))

    def _stored(self, slots: pd.DataFrame, schema: StructType) -> DataFrame:
        """Read the given slots' rows, with partition pruning on `shard` and predicate pushdown on `virtual_slot`."""
        rows = self.spark.createDataFrame([], schema).limit(0)
        for version, version_slots in slots[slots.n_rows > 0].groupby("stored_in"):
            version_rows = self.spark.read.schema(schema).parquet(
                self._path(version, "shards")
            )
            for name in ("shard", "virtual_slot"):
                version_rows = version_rows.where(
                    f"{name} IN ({','.join(map(str, version_slots[name].unique()))})"
                )
            rows = rows.unionByName(version_rows)
        return rows

    def _schema(self, version: int) -> StructType:
        return StructType.fromJson(
            json.loads(self.slot_map(version).schema["virtual_slot"].metadata["rows"])
        )

    def read(self, version: int | None = None) -> DataFrame:
        """Read a version (default: current), with each row's `virtual_slot`, `shard` and `position` in the shard."""
        version = version or self.current_version()
        slots = self._held_map(version)
        rows = wrap_rows(
            self._stored(slots, self._schema(version)), virtual_slot=col("virtual_slot")
        )
        joined = rows.join(self._for_tasks(slots, "first_position"), "virtual_slot")
        return unwrap_rows(
            joined.withColumn("position", expr("first_position + row.slot_position")),
            ["position"],
        )

    def _slot(self, offset: Column) -> Column:
        return (
            ((pmod("hash", lit(self.n_slots)) + offset) % self.n_slots)
            .cast("int")
            .alias("virtual_slot")
        )

    def _totals(self, records: DataFrame) -> pd.DataFrame:
        """Aggregate `_TOTAL_COLUMNS` for every slot. A record with more rows than there are slots wraps around."""
        exploded = records.withColumn(
            "repeat", explode(expr(f"sequence(0, least(n_rows, {self.n_slots:d}) - 1)"))
        )
        n_rows = expr(f"(n_rows - repeat - 1) div {self.n_slots:d} + 1")
        checksum = (F.sum("checksum") % 2**62).cast("bigint")
        aggregates = (
            F.sum(n_rows),
            count_if(col("repeat") == 0),
            F.sum(n_rows * col("size")),
            checksum,
        )
        totals = (
            exploded.groupBy(self._slot(col("repeat")))
            .agg(*aggregates)
            .toDF("virtual_slot", *_TOTAL_COLUMNS)
        )
        return (
            totals.toArrow()
            .to_pandas()
            .set_index("virtual_slot")
            .reindex(range(self.n_slots), fill_value=0)
        )

    def _edited_map(
        self, totals: pd.DataFrame, n_shards: int
    ) -> tuple[int, pd.DataFrame]:
        """Return the next version and its slot map. Slots that need writing have `stored_in` set to that version."""
        if not 1 <= n_shards <= self.n_slots <= MAX_SLOTS:
            raise ValueError(
                f"need 1 <= shards <= slots <= {MAX_SLOTS}, got {n_shards} and {self.n_slots}"
            )
        current = self.current_version()
        version = max(self._begun(), default=0) + 1
        previous_map = self._held_map(current) if current else None
        shards = assign_slots(
            totals.n_bytes.tolist(),
            n_shards,
            previous_map.shard.tolist() if current else None,
        )
        slots = pd.DataFrame(
            {"virtual_slot": totals.index, "shard": shards, "stored_in": version},
            dtype="int32",
        )
        slots["previous_shard"] = pd.Series(
            previous_map.shard if current else None, slots.index, "Int32"
        )
        slots = slots.join(totals[list(_TOTAL_COLUMNS)])
        slots["first_position"] = slots.groupby("shard").n_rows.cumsum() - slots.n_rows
        if current:
            unchanged = (
                slots[["shard", *_TOTAL_COLUMNS]]
                == previous_map[["shard", *_TOTAL_COLUMNS]]
            ).all(axis=1)
            slots.loc[unchanged, "stored_in"] = previous_map.stored_in[unchanged]
        return version, slots

    def _with_tasks(self, slots: pd.DataFrame) -> tuple[pd.DataFrame, int]:
        """Return the given slots with a write `task` assigned to each, and the number of tasks."""
        n_tasks = shuffle_partition_count(
            self.spark, int(slots.n_bytes.sum()), self.n_slots, TASK_BYTES
        )
        tasks = assign_write_tasks(
            slots.n_bytes.tolist(), slots.shard.tolist(), n_tasks
        )
        return slots.assign(task=np.array(tasks, np.int32)), n_tasks

    def _placed(
        self, hashed: DataFrame, records: DataFrame, slots: pd.DataFrame
    ) -> DataFrame:
        """Partition the given slots' rows by write task, adding `virtual_slot`, `shard` and `slot_position`.

        A record's rows are shuffled to its hash slot and numbered there, and only the duplicates are shuffled again.
        Skewed records, with too many rows for one task, are numbered across tasks beforehand.
        """
        slots, n_tasks = self._with_tasks(slots)
        max_occurrences = records.select(F.max("n_rows")).first()[0] or 0

        def join_slot_map(rows: DataFrame, how: str, *columns: str) -> DataFrame:
            rows = rows.withColumn("virtual_slot", self._slot(col("repeat") - 1))
            return rows.join(self._for_tasks(slots, *columns), "virtual_slot", how)

        def repartition_by_task(rows: DataFrame, how: str) -> DataFrame:
            task = coalesce("task", col("virtual_slot") % n_tasks)
            rows = join_slot_map(rows, how, "task").withColumn("task", task)
            # Drop the slot so first occurrences and duplicates need the same columns and Spark reuses the shuffle.
            return rows.drop("virtual_slot").repartitionById(n_tasks, "task")

        def assign_positions(rows: DataFrame, offset: Column) -> DataFrame:
            window = Window.partitionBy("shard", "virtual_slot", "task").orderBy(
                "hash", "checksum"
            )
            rows = join_slot_map(rows, "inner", "shard", "n_records")
            rows = rows.withColumn(
                "slot_position", offset + row_number().over(window).cast("bigint") - 1
            )
            return unwrap_rows(rows, ["virtual_slot", "slot_position", "shard"])

        hashed = hashed.withColumn("repeat", lit(1))
        if max_occurrences <= 1:
            return assign_positions(repartition_by_task(hashed, "inner"), lit(0))
        duplicates = hashed.limit(0)
        if max_occurrences > sizes.GROUP_ROWS:
            skewed_keys = sizes.broadcast_if_small(
                records.where(col("n_rows") > sizes.GROUP_ROWS).select("hash")
            )
            skewed_rows = with_occurrence_number(
                hashed.join(skewed_keys, "hash", "left_semi"), ["hash"]
            )
            hashed = hashed.join(skewed_keys, "hash", "left_anti").unionByName(
                skewed_rows.where("repeat = 1")
            )
            duplicates = skewed_rows.where("repeat > 1")
        occurrence_number = row_number().over(
            Window.partitionBy("hash", "task").orderBy("checksum")
        )
        numbered = repartition_by_task(hashed, "left").withColumn(
            "repeat", occurrence_number
        )
        duplicates = duplicates.unionByName(
            numbered.where("repeat > 1").drop("virtual_slot", "task")
        )
        first_occurrences = assign_positions(numbered.where("repeat = 1"), lit(0))
        return first_occurrences.union(
            assign_positions(repartition_by_task(duplicates, "inner"), col("n_records"))
        )

    def _publish(self, version: int, rows: DataFrame, slots: pd.DataFrame) -> DataFrame:
        rows.write.partitionBy("shard").parquet(self._path(version, "shards"))
        # Store the row schema in the map's metadata, since there may be no data file to infer it from.
        map_df = self.spark.createDataFrame(
            pa.Table.from_pandas(slots, preserve_index=False)
        ).coalesce(1)
        map_df.withMetadata("virtual_slot", {"rows": rows.schema.json()}).write.parquet(
            self._path(version, "slot_map")
        )
        return self.read(version)

    def write(self, docs: DataFrame, n_shards: int) -> DataFrame:
        """Write `docs` as the next version and `read` it back. Slots with unchanged rows and shard are not rewritten.

        Adds `virtual_slot`, `slot_position`, `shard`, and `position` (contiguous from 0 within each shard), replacing
        any existing columns with those names. A record is identified by its id and text together, either of which may
        be null, so duplicate texts and null or duplicate ids do not cause skew. A record's n-th row is placed n - 1
        slots after its first, regardless of the rest of the corpus. A very long text is never split and makes its slot
        larger. Empty input produces a slot map and no rows.
        """
        with low_disk_usage(self.spark):
            hashed = _with_size_and_hashes(docs)
            totals = (
                F.count("*"),
                F.max("size"),
                F.sum(col("checksum").cast("decimal(20)")),
            )
            records = materialize(
                hashed.groupBy("hash")
                .agg(*totals)
                .toDF("hash", "n_rows", "size", "checksum"),
                "ids",
            )
            version, slots = self._edited_map(self._totals(records), n_shards)
            rows = self._placed(
                hashed.drop("size"), records, slots[slots.stored_in == version]
            )
            return self._publish(version, rows, slots)

    def rebalance(self, n_shards: int) -> DataFrame:
        """Rebalance the current version over `n_shards` and `read` the result. Only slots that move are rewritten."""
        previous_map = self._held_map(current := self.current_version())
        version, slots = self._edited_map(previous_map, n_shards)
        moved, n_tasks = self._with_tasks(slots[slots.stored_in == version])
        rows = wrap_rows(
            self._stored(previous_map.loc[moved.index], self._schema(current)),
            virtual_slot=col("virtual_slot"),
        )
        rows = rows.join(
            self._for_tasks(moved, "shard", "task"), "virtual_slot"
        ).repartitionById(n_tasks, "task")
        rows = unwrap_rows(rows, ["shard"]).sortWithinPartitions(
            "shard", "virtual_slot", "slot_position"
        )
        with low_disk_usage(self.spark):
            return self._publish(version, rows, slots)
