"""Mix sources according to target weights, using only built-in Spark functions.

Each source first contributes as many full epochs as fit in its target. The remainder is a weighted sample without
replacement (Efraimidis and Spirakis, 2006): each document gets an exponential random key divided by its quality, and
documents are selected in ascending key order until their cumulative size is closest to the remaining budget.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    nanvl,
    octet_length,
    regexp_count,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from shelfscan.llm.tables import (
    WORD_PATTERN,
    low_disk_usage,
    text_or_empty,
    unwrap_rows,
    with_occurrence_number,
    wrap_rows,
)
from shelfscan.operators.joins import skew_join
from shelfscan.operators.ranking import with_ordinal
from shelfscan.operators.sizes import broadcast_if_small
from shelfscan.sources.scratch import materialize, materialize_result

_MIN_QUALITY = 1e-9


@dataclass(frozen=True)
class Budget:
    """Size limits and sampling seed for a mix."""

    # Target size of the mix, as a multiple of the corpus size.
    corpus_share: float = 1.5
    # Maximum number of passes over any source.
    max_epochs: float = 2.0
    seed: int = 0


def word_count() -> Column:
    """Return the number of words in `text`, or 0 if it is null."""
    return regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("bigint")


def plain_text_quality() -> Column:
    """Return a cheap quality score of at most 1 for `text`, penalizing very short and symbol-heavy texts."""
    length, n_symbols = octet_length(text_or_empty()) + 1, regexp_count(
        text_or_empty(), lit("[#*$%&|<>]")
    )
    return least(length / 300, lit(1.0)) / (1 + 50.0 * n_symbols / length)


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` from `cycle`, round-robin in code point order with nulls last."""
    ranked = with_ordinal(
        docs.select("source").distinct(), "rank", [col("source").asc_nulls_last()]
    )
    weights = array(*(lit(float(weight)) for weight in cycle))
    return ranked.select(
        "source", weights[((col("rank") - 1) % len(cycle)).cast("int")].alias("weight")
    )


def _allocate_targets(sources: DataFrame, budget: Budget) -> DataFrame:
    """Allocate the budget by `weight`, redistributing the excess until no source exceeds its cap (water-filling)."""
    cap = budget.max_epochs * col("source_size")
    weight = col("weight")
    total_budget = budget.corpus_share * (
        sources.select(F.sum("source_size")).first()[0] or 0
    )
    scale = 0.0
    while True:
        at_cap = scale * weight >= cap
        capped_size, active_weight = sources.select(
            F.sum(when(at_cap, cap)), F.sum(when(~at_cap, weight))
        ).first()
        next_scale = (
            (total_budget - (capped_size or 0)) / active_weight
            if active_weight
            else scale
        )
        if next_scale <= scale:
            return sources.withColumn("target", least(cap, scale * weight))
        scale = next_scale


def _find_cutoff_keys(sampling_keys: DataFrame, remainders: DataFrame) -> DataFrame:
    """For each source `group`, find the `last_key` that fits its `remainder` and the `surplus` row count at that key.

    Prefix sums are computed within key bins and then across them. Regardless of the quality scores, the log of a key
    has a density below 1/e, so both bin size and bin count grow only with the square root of the corpus size.
    """
    bins_per_unit = 1 + math.sqrt(sampling_keys.count()) / 8
    key_totals = sampling_keys.groupBy("group", "key").agg(
        F.sum("size").alias("size"), count("*").alias("n_rows")
    )
    binned = key_totals.withColumn("bin", floor(log("key") * bins_per_unit))
    preceding_size = F.sum("size").over(
        Window.partitionBy("group").orderBy("bin")
    ) - col("size")
    bins = (
        binned.groupBy("group", "bin")
        .agg(F.sum("size").alias("size"))
        .withColumn("before", preceding_size)
    )
    budgets = (
        bins.join(remainders, "group")
        .selectExpr("group", "bin", "remainder - before AS room")
        .filter("room > 0")
    )

    running_size = F.sum("size").over(Window.partitionBy("group", "bin").orderBy("key"))
    running_totals = skew_join(binned, budgets, ["group", "bin"], "inner").withColumn(
        "through", running_size
    )
    selected = running_totals.filter(
        "through - size + size / n_rows / 2 <= room"
    ).selectExpr(
        "group",
        "key AS last_key",
        "greatest(ceil(try_divide(through - room, size / n_rows) - 0.5), 0) AS surplus",
    )
    return (
        selected.groupBy("group")
        .agg(F.max(struct("last_key", "surplus")).alias("last"))
        .select("group", "last.*")
    )


def _build_sampling_plan(
    keyed: DataFrame, weights: DataFrame, budget: Budget
) -> DataFrame:
    """Compute `source_size`, `target`, full `epochs` and the cutoff from `_find_cutoff_keys` per source `group`."""
    sampling_keys = materialize(keyed.select("group", "size", "key"), "draws")
    sizes = sampling_keys.groupBy("group").agg(F.sum("size").alias("source_size"))
    weights = weights.groupBy(struct("source").alias("group")).agg(
        F.max("weight").alias("weight")
    )
    sources = sizes.join(weights, "group", "left").withColumn(
        "weight", greatest("weight", lit(0.0))
    )
    sources = _allocate_targets(materialize(sources, "sources"), budget)
    sources = sources.withColumn(
        "epochs", expr("nvl(floor(try_divide(target, source_size)), 0)")
    )
    remainders = sources.selectExpr(
        "group", "target - epochs * source_size AS remainder"
    )
    return sources.drop("weight").join(
        _find_cutoff_keys(sampling_keys, remainders), "group", "left"
    )


def _remove_surplus(planned: DataFrame) -> DataFrame:
    """Decrement `copies` for rows at the cutoff that exceed the budget. Duplicate rows share a key, so they can tie."""
    at_cutoff = expr("key <=> last_key AND surplus > 0")
    tied = with_occurrence_number(planned.filter(at_cutoff), ["group"])
    trimmed = tied.withColumn("copies", expr("copies - int(repeat <= surplus)")).drop(
        "repeat"
    )
    return planned.filter(~at_cutoff).unionByName(trimmed)


def _apply_sampling_plan(
    docs: DataFrame, weights: DataFrame, size: Column, quality: Column, budget: Budget
) -> DataFrame:
    uniform = (
        shiftrightunsigned(xxhash64(lit(budget.seed), "doc_id", "text"), 12) + 0.5
    ) / 2**52
    quality = greatest(nanvl(quality.cast("double"), lit(0.0)), lit(_MIN_QUALITY))
    # Wrap the source in a struct to make the join key null-safe.
    keyed = wrap_rows(
        docs,
        group=struct("source"),
        size=coalesce(size, lit(0)),
        key=-log(uniform) / quality,
    )
    with low_disk_usage(docs.sparkSession):
        plan = materialize_result(
            docs.sparkSession,
            lambda: _build_sampling_plan(keyed, weights, budget),
            "mix",
        )
    planned = keyed.join(broadcast_if_small(plan), "group")
    planned = planned.withColumn(
        "copies", expr("int(epochs + if(key <= last_key, 1, 0))")
    )
    return _remove_surplus(planned) if plan.filter("surplus > 0").count() else planned


def with_copy_counts(
    docs: DataFrame,
    weights: DataFrame,
    size: Column,
    quality: Column,
    budget: Budget = Budget(),
) -> DataFrame:
    """Add each row's `size`, its source's `source_size` and `target`, and its number of `copies` in the mix.

    `weights` has a `weight` per `source`. Null is a valid source, and a source with no weight contributes nothing.
    Documents are never split, so a source misses its target by at most half a document. Rows with the same id and
    text get the same sampling key, and as many as fit are selected. A null size counts as 0, and rows with a null,
    NaN or non-positive quality are sampled last. The result depends only on the rows and the seed. Very long texts
    get no special handling, empty input gives empty output, and the added columns overwrite any with the same name.
    """
    return unwrap_rows(
        _apply_sampling_plan(docs, weights, size, quality, budget),
        ["size", "source_size", "target", "copies"],
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    size: Column,
    quality: Column,
    budget: Budget = Budget(),
) -> DataFrame:
    """Return the mixed corpus, with each row unchanged and repeated according to `with_copy_counts`."""
    planned = _apply_sampling_plan(docs, weights, size, quality, budget)
    return unwrap_rows(planned.select("row", explode(array_repeat(lit(0), "copies"))))
