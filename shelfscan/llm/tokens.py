"""Token ids for many texts at once, by a tokenizer file of the `tokenizers` library."""

from __future__ import annotations

import json
import os
import re
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from shelfscan.llm.words import counts_to_offsets, pack, slice_by_bytes, unpack

# An encoder remembers the ids of so many bytes of distinct chunks, and then starts anew.
REMEMBERED_BYTES = 8 * 2**20

# The tokenizer takes twice as long for words one by one as for lines of so many.
_LINE_WORDS = 64

# The first bytes of the characters that can be white space, in ASCII and in the rest of UTF-8.
_MAY_BE_SPACE = np.array(
    [byte <= 0x20 or byte in (0xC2, 0xE1, 0xE2, 0xE3) for byte in range(256)]
)


def _is_plain_byte_level(definition: dict) -> bool:
    """Whether a tokenizer does nothing to a text but the byte-level split, before it encodes each part alike."""
    split = definition["pre_tokenizer"] or {}
    is_plain = (
        split.get("type") == "ByteLevel"
        and split.get("use_regex", True)
        and not split["add_prefix_space"]
    )
    return (
        is_plain
        and not definition["normalizer"]
        and not definition["model"].get("dropout")
    )


def _token_sizes(definition: dict) -> np.ndarray | None:
    """The bytes of text behind each id, if these tell which tokens of a line of words belong to which word."""
    model = definition["model"]
    added = [token["content"] for token in definition["added_tokens"]]
    has_affixes = model.get("continuing_subword_prefix") or model.get(
        "end_of_word_suffix"
    )
    if (
        "merges" not in model
        or has_affixes
        or any(re.fullmatch(r"[\w ]+", token) for token in added)
    ):
        return None
    sizes = np.zeros(max(model["vocab"].values()) + 1, np.int64)
    sizes[list(model["vocab"].values())] = list(map(len, model["vocab"]))
    return sizes if model["vocab"].keys() >= set(ByteLevel.alphabet()) else None


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """The bytes before which the byte-level split breaks whatever else the text holds, and past which it never looks.

    That is so where an ASCII letter meets any other ASCII character, at a space before something visible, and after
    a line feed between visible characters.
    """
    letter = (data | 32) - np.uint8(ord("a")) < 26
    breaks = np.zeros(len(data) + 1, bool)
    breaks[1:-1] = letter[:-1] & ~letter[1:] & (data[1:] < 128)
    spaces = np.flatnonzero((data[:-1] == 32) & ~breaks[:-2])
    breaks[spaces] = ~_MAY_BE_SPACE[data[spaces + 1]]
    feeds = np.flatnonzero(data[1:-1] == 10)
    breaks[feeds + 2] |= (data[feeds] - np.uint8(0x21) < 0x5E) & ~_MAY_BE_SPACE[
        data[feeds + 2]
    ]
    return breaks


class TextEncoder:
    """Gives each text the ids of `Tokenizer.encode(text, add_special_tokens=False)`, untruncated and unpadded.

    Most of a corpus is the same words again. With a byte-level tokenizer, texts are therefore cut into chunks where no
    token can reach across, and the tokenizer sees each distinct chunk once. For any other tokenizer, and for a text
    that spells one of the added tokens, the chunk is the whole text.
    """

    def __init__(self, path: str):
        definition = json.loads(Path(path).read_bytes())
        self._tokenizer = Tokenizer.from_file(path)
        self._can_cut = _is_plain_byte_level(definition)
        self._token_sizes = _token_sizes(definition) if self._can_cut else None
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self.last_id = max(self._tokenizer.get_vocab().values())
        self._forget()

    def _forget(self) -> None:
        self._known, self._known_ids = pa.array([], pa.binary()), pa.array(
            [], pa.binary()
        )

    def _chunk_offsets(
        self, texts: pa.Array, data: np.ndarray, text_offsets: np.ndarray
    ) -> np.ndarray:
        if not self._can_cut:
            return np.unique(text_offsets)
        breaks = _find_safe_split_points(data)
        for token in self._added_tokens:
            for text in pc.indices_nonzero(
                pc.match_substring(texts, token)
            ).to_pylist():
                breaks[text_offsets[text] : text_offsets[text + 1]] = False
        breaks[text_offsets] = True
        return np.flatnonzero(breaks)

    def _ids(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        ids = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
        return np.fromiter(chain.from_iterable(ids), np.uint32), counts_to_offsets(
            list(map(len, ids))
        )

    def _tokenized(self, chunks: pa.Array) -> pa.Array:
        """The packed ids of each chunk."""
        texts = chunks.view(pa.string())
        if self._token_sizes is None:
            return pack(*self._ids(texts.to_pylist()))
        is_word = pc.match_substring_regex(texts, r"^ \pL+$").to_numpy(
            zero_copy_only=False
        )
        data, word_offsets = unpack(texts.filter(is_word), np.uint8)
        lines = pack(data, np.append(word_offsets[::_LINE_WORDS], len(data))).view(
            pa.string()
        )
        ids, _ = self._ids(lines.to_pylist())
        of_words = pack(
            ids,
            np.searchsorted(counts_to_offsets(self._token_sizes[ids]), word_offsets),
        )
        both = pa.concat_arrays(
            [of_words, pack(*self._ids(texts.filter(~is_word).to_pylist()))]
        )
        return both.take(np.argsort(np.argsort(~is_word, kind="stable")))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and each text's offset among them. A null text has none."""
        texts = texts.fill_null("")
        data, text_offsets = unpack(texts, np.uint8)
        if not len(data):
            return np.zeros(0, np.uint32), text_offsets
        chunk_offsets = self._chunk_offsets(texts, data, text_offsets)
        n_known = len(self._known)
        # The known chunks come first, and so keep their numbers.
        numbered = pa.concat_arrays(
            [self._known, pack(data, chunk_offsets)]
        ).dictionary_encode()
        new = numbered.dictionary[n_known:]
        known_ids = pa.concat_arrays(
            [
                self._known_ids,
                *(self._tokenized(new[part]) for part in slice_by_bytes(new, 2**16)),
            ]
        )
        self._known, self._known_ids = numbered.dictionary, known_ids
        if self._known.nbytes > REMEMBERED_BYTES:
            self._forget()
        ids, id_offsets = unpack(known_ids.take(numbered.indices[n_known:]), np.uint32)
        return ids, id_offsets[np.searchsorted(chunk_offsets, text_offsets)]
