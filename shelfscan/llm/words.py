"""Vectorized word splitting and hashing that operates directly on Arrow buffers."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Approximate bytes of text a task processes at a time, chosen so its arrays fit in the CPU cache.
SLICE_BYTES = 2**19

_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every input bit affects every output bit."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def salt_hashes(hashes: np.ndarray, salts: np.ndarray) -> np.ndarray:
    """Rehash each hash with its corresponding small integer salt."""
    return mix64(hashes + salts.astype(np.uint64) * _GOLDEN_GAMMA)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def positions_in_runs(counts: np.ndarray) -> np.ndarray:
    """Return the 0-based position of each element within its run."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], counts)


def run_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values between consecutive offsets. Empty runs sum to 0."""
    sums = np.add.reduceat(np.append(values, values.dtype.type(0)), offsets)[:-1]
    sums[offsets[:-1] == offsets[1:]] = 0
    return sums


def span_hashes(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a polynomial rolling hash of each span of `hashes` using prefix sums. Spans may overlap or be empty."""
    powers = np.cumprod(np.full(len(hashes) + 1, _GOLDEN_GAMMA))
    inverses = np.cumprod(
        np.full(len(hashes) + 1, pow(int(_GOLDEN_GAMMA), -1, 2**64), np.uint64)
    )
    prefix_sums = np.concatenate(
        [np.zeros(1, np.uint64), np.cumsum(hashes * powers[:-1])]
    )
    return mix64((prefix_sums[ends] - prefix_sums[starts]) * inverses[starts])


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each run of numbers into one binary value, which Spark can transfer without per-element overhead."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values.tobytes()),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def unpack(
    column: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary column into flat values and offsets. This is the inverse of `pack`."""
    column = column.cast(pa.large_binary())
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    _, offset_buffer, data = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(memoryview(data or b"")[offsets[0] : offsets[-1]], dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def slice_by_bytes(
    texts: pa.Array | pa.ChunkedArray, n_bytes: int | None = None
) -> Iterator[slice]:
    """Return consecutive slices of whole texts, each about `n_bytes` (default `SLICE_BYTES`) plus at most one text."""
    starts = counts_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy() + 1)[:-1]
    slice_starts = np.flatnonzero(
        np.diff(starts // (n_bytes or SLICE_BYTES), prepend=-1)
    )
    return (slice(*bounds) for bounds in pairwise([*slice_starts.tolist(), len(texts)]))


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, delimited by ASCII whitespace. Null texts have no words."""

    data: np.ndarray  # UTF-8 bytes of the texts, each text followed by one space
    byte_offsets: np.ndarray  # offset of each text in `data`
    starts: np.ndarray  # start offset of each word in `data`
    ends: np.ndarray
    offsets: np.ndarray  # offset of each text in the word arrays
    owners: np.ndarray  # index of the text containing each word

    @classmethod
    def of(
        cls,
        texts: pa.Array | pa.ChunkedArray,
        fold_case: bool = False,
        letters: np.ndarray | None = None,
    ) -> Words:
        """Split texts into words. `fold_case` lowercases A-Z, and `letters` is a mask of the bytes that form words."""
        empty, space = pa.array([b"", b" "], pa.large_binary())
        delimited = pc.binary_join_element_wise(
            texts.cast(pa.large_binary()).fill_null(empty), empty, space
        )
        data, byte_offsets = unpack(delimited, np.uint8)
        if fold_case:
            data = data | (data - np.uint8(ord("A")) < 26).view(np.uint8) * np.uint8(32)
        in_word = (
            (data != 32) & (data - np.uint8(9) > 4)
            if letters is None
            else letters.take(data)
        )
        starts, ends = (
            np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T.copy()
        )
        offsets = np.searchsorted(starts, byte_offsets)
        return cls(
            data,
            byte_offsets,
            starts,
            ends,
            offsets,
            np.repeat(np.arange(len(texts)), np.diff(offsets)),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every window of `width` words that fits within a single text."""
        end_text_indices = self.owners[width - 1 :]
        return np.flatnonzero(self.owners[: len(end_text_indices)] == end_text_indices)

    def spellings(self) -> pa.Array:
        """Return the bytes of each word."""
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]), len(self.data)
        )
        return pack(self.data, boundaries).take(2 * np.arange(len(self.starts)))

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each full word, processing it in 8-byte blocks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=1)
        lengths = self.ends - self.starts
        hashes = mix64(
            uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )

        long_word_idx = np.flatnonzero(lengths > 8)
        n_extra_blocks = (lengths[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, n_extra_blocks)
        block_offsets = 8 * positions_in_runs(n_extra_blocks) + 8
        blocks = (
            uint64_view[self.starts[word_idx] + block_offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - block_offsets, 8)]
        )
        hashes[long_word_idx] += run_sums(
            salt_hashes(blocks, block_offsets), counts_to_offsets(n_extra_blocks)
        )
        return salt_hashes(hashes, lengths)
