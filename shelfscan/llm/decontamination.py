"""Detect benchmark passages in training documents by winnowing, using only built-in Spark functions.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) keeps the minimum k-gram hash of every sliding window. A span shared
by two texts therefore yields the same fingerprint in both, provided it is at least one window long. Documents are
joined to the benchmark on fingerprint. Each hit is then expanded to the windows that selected it, and these are
compared word for word, so the result is exact.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    get,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

from shelfscan.llm.expressions import indexes, let
from shelfscan.llm.tables import low_disk_usage, text_or_empty, unwrap_rows, wrap_rows
from shelfscan.operators.sizes import broadcast_if_small
from shelfscan.sources.scratch import materialize, materialize_result

WINDOW_WORDS = 10

# Words per hashed k-gram. Longer k-grams give fewer false positives; shorter ones give fewer fingerprints.
_GRAM_WORDS = 6

# A word is a run of ASCII letters, digits and non-ASCII characters, so ASCII punctuation cannot mask a match.
_SEPARATORS = "".join(char for char in map(chr, range(128)) if not char.isalnum())
# List the characters individually: Java regex uses a lookup table for these, but tests ranges sequentially.
_WORD_PATTERN = "[^" + "".join(rf"\x{ord(char):02X}" for char in _SEPARATORS) + "]+"


def _tokenize() -> Column:
    from_chars = string.ascii_uppercase + _SEPARATORS
    to_chars = string.ascii_lowercase + " " * len(_SEPARATORS)
    return array_remove(
        split(translate(text_or_empty(), from_chars, to_chars), " "), ""
    )


def _document_key() -> Column:
    """Build a join key that distinguishes texts with a duplicate or null `doc_id`."""
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def _extract_phrase(words: Column, start: Column, length: Column) -> Column:
    return array_join(F.slice(words, start + 1, length), " ")


def _sliding_reduce(
    values: Column, width: int, combine: Callable[[Column, Column], Column]
) -> Column:
    """Reduce each sliding window of `width` values by repeated doubling. The trailing windows are incomplete."""

    def combine_shifted(acc: Column, step: int) -> Column:
        return zip_with(
            acc,
            F.slice(acc, step + 1, size(acc)),
            lambda left, right: combine(left, right),
        )

    for level in range((width - 1).bit_length()):
        values = let(
            values, partial(combine_shifted, step=min(2**level, width - 2**level))
        )
    return values


def _window_minima(words: Column, span: int) -> Column:
    """Return the minimum k-gram hash in each window of `span` consecutive words."""
    k = min(span, _GRAM_WORDS)
    hashes = (
        _sliding_reduce(words, k, xxhash64)
        if k > 1
        else transform(words, lambda word: xxhash64(word))
    )
    return F.slice(
        _sliding_reduce(hashes, span - k + 1, least),
        1,
        greatest(size(words) - span + 1, lit(0)),
    )


def _select_fingerprints(minima: Column) -> Column:
    """Run-length encode the window minima as fingerprints with their `first` and `last` window index."""

    def to_runs(starts: Column) -> Column:
        def build_run(start: Column, index: Column) -> Column:
            last = coalesce(get(starts, index + 1), size(minima)) - 1
            return struct(
                minima[start].alias("fingerprint"),
                start.alias("first"),
                last.alias("last"),
            )

        return transform(starts, build_run)

    return let(
        F.filter(
            indexes(size(minima)), lambda i: ~get(minima, i - 1).eqNullSafe(minima[i])
        ),
        to_runs,
    )


def _build_benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Explode benchmark items into windows: `item`, `phrase`, `length` and `span`, the prefix length to winnow.

    Documents are winnowed once per distinct span. To limit the number of spans, items shorter than the window round
    theirs down to a power of two.
    """
    items = benchmark.select(
        col("item_id").cast("string").alias("item"), _tokenize().alias("words")
    )
    items = items.withColumn("length", least(size("words"), lit(window))).filter(
        "length > 0"
    )
    words, length = col("words"), col("length")
    phrases = transform(
        indexes(size(words) - length + 1),
        lambda start: _extract_phrase(words, start, length),
    )
    span = when(length == window, window).otherwise(
        F.pow(2, F.length(F.bin(length)) - 1).cast("int")
    )
    return items.select(
        "item", explode(phrases).alias("phrase"), "length", span.alias("span")
    ).distinct()


def _find_fingerprint_hits(
    docs: DataFrame, windows: DataFrame, spans: Sequence[int]
) -> DataFrame:
    """Return each matching document's `key` and `hits`: the window runs that share a fingerprint with the benchmark."""
    words = col("words")
    fingerprint = coalesce(
        *(when(col("span") == span, _window_minima(words, span)[0]) for span in spans)
    )
    lookup = windows.withColumn("words", split("phrase", " ")).select(
        fingerprint.alias("fingerprint"), "length"
    )
    lookup = broadcast_if_small(materialize(lookup.distinct(), "fingerprints"))

    winnowed = concat(
        *(let(_window_minima(words, span), _select_fingerprints) for span in spans)
    )
    doc_runs = docs.select(
        _document_key().alias("key"), _tokenize().alias("words")
    ).select("key", inline(winnowed))
    hits = doc_runs.join(lookup, "fingerprint")
    return hits.groupBy("key").agg(
        collect_set(struct("first", "last", "length")).alias("hits")
    )


def _positions_to_spans(positions: Column) -> Column:
    """Merge sorted, distinct positions into half-open [`start`, `end`) spans."""
    starts = F.filter(
        positions, lambda position, i: ~get(positions, i - 1).eqNullSafe(position - 1)
    )
    lasts = F.filter(
        positions, lambda position, i: ~get(positions, i + 1).eqNullSafe(position + 1)
    )
    return zip_with(
        starts,
        lasts,
        lambda start, last: struct(start.alias("start"), (last + 1).alias("end")),
    )


def _find_overlaps(docs: DataFrame, benchmark: DataFrame, window: int) -> DataFrame:
    windows = materialize(_build_benchmark_windows(benchmark, window), "windows")
    spans = sorted(row.span for row in windows.select("span").distinct().collect()) or [
        window
    ]
    hits = materialize(_find_fingerprint_hits(docs, windows, spans), "hits")

    def expand_hits(words: Column) -> Column:
        def extract_windows(hit: Column) -> Column:
            return transform(
                sequence(hit["first"], hit["last"]),
                lambda start: struct(
                    start, hit["length"], _extract_phrase(words, start, hit["length"])
                ),
            )

        return flatten(transform("hits", extract_windows))

    hit_docs = docs.select(_document_key().alias("key"), "text").join(
        broadcast_if_small(hits), "key"
    )
    candidates = hit_docs.select(
        "key", inline(let(_tokenize(), expand_hits)).alias("start", "length", "phrase")
    )
    matches = candidates.join(
        broadcast_if_small(windows.drop("span")), ["phrase", "length"]
    )
    covered = flatten(collect_set(sequence("start", col("start") + col("length") - 1)))
    overlaps = matches.groupBy("key").agg(
        covered.alias("covered"), sort_array(collect_set("item")).alias("items")
    )
    return overlaps.select(
        "key",
        let(sort_array(array_distinct("covered")), _positions_to_spans).alias(
            "hit_spans"
        ),
        "items",
    )


def _materialize_overlaps(
    docs: DataFrame, benchmark: DataFrame, window: int
) -> DataFrame:
    if window < 1:
        raise ValueError(f"a window needs at least one word, got {window}")
    with low_disk_usage(docs.sparkSession):
        return materialize_result(
            docs.sparkSession,
            lambda: _find_overlaps(docs, benchmark, window),
            "overlaps",
        )


def with_benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Annotate each row with its overlap with `benchmark` (`item_id`, `text`), ignoring ASCII case.

    Searches for every `window` consecutive words of an item; shorter items must match in full. Adds `n_words`,
    `hit_spans` (zero-based word positions), `n_hit` (the number of words in those spans), `items` (sorted item ids
    as strings) and `contaminated`, overwriting existing columns with these names.

    Null text has no words. Items without words match nothing; items with a null id match but are omitted from
    `items`. Each row is evaluated on its own text, even if ids are null or duplicated. Long texts are not chunked:
    each is searched as a single array of words. An empty corpus stays empty, and an empty benchmark matches nothing.
    """
    overlaps = broadcast_if_small(_materialize_overlaps(docs, benchmark, window))
    n_words = regexp_count(text_or_empty(), lit(_WORD_PATTERN)).cast("bigint")
    joined = wrap_rows(docs, key=_document_key(), n_words=n_words).join(
        overlaps, "key", "left"
    )
    spans = coalesce("hit_spans", array())
    overlap_columns = {
        "hit_spans": spans,
        "n_hit": aggregate(
            spans,
            lit(0).cast("bigint"),
            lambda acc, span: acc + span["end"] - span["start"],
        ),
        "items": coalesce("items", array()),
        "contaminated": isnotnull("hit_spans"),
    }
    return unwrap_rows(
        joined.withColumns(overlap_columns), ["n_words", *overlap_columns]
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Drop the rows that `with_benchmark_overlap` would flag as contaminated, leaving the rest unchanged."""
    contaminated_keys = broadcast_if_small(
        _materialize_overlaps(docs, benchmark, window).select("key")
    )
    return unwrap_rows(
        wrap_rows(docs, key=_document_key()).join(contaminated_keys, "key", "left_anti")
    )
