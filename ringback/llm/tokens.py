"""Encode full texts as token ids using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
import string
from collections.abc import Iterable
from functools import reduce
from itertools import chain
from operator import or_
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from ringback.llm.batches import (
    to_binary_array,
    get_bytes_and_offsets,
    lengths_to_offsets,
    concat_ranges,
)
from ringback.llm.words import HASH_MULTIPLIER, mix_hashes
from ringback.llm.workers import cached_while_busy

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
EOS_TOKEN_ID = 2

_SLOT_BITS = 21
_SLOT_IDS = 11
_KEY_BYTES = 24
_WORDS_PER_STEP = 1 << 17
_WORDS_PER_TEXT = 64

# Row n is a bitmask that keeps the first n bytes of a key.
_KEY_MASKS = (np.tri(_KEY_BYTES + 1, _KEY_BYTES, -1, np.uint8) * np.uint8(255)).view(
    "<u8"
)


class Encoder:
    """Tokenizes documents on executors. The tokenizer file only needs to exist on the driver."""

    def __init__(
        self, spark: SparkSession, path: str | None = None, end_id: int = EOS_TOKEN_ID
    ):
        """Broadcast the tokenizer file at ``path``, or the default tokenizer in ``TOKENIZER_DIR``."""
        tokenizer_path = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        )
        self._definition = spark.sparkContext.broadcast(
            tokenizer_path.read_text(encoding="utf-8")
        )
        self.end_id = end_id

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` after each text, and the count per text."""
        ids, offsets = _load_encoder(self._definition.value).encode(texts)
        return np.insert(ids, offsets[1:], self.end_id), np.diff(offsets) + 1


class _GenericEncoder:
    """Fallback encoder that works with any tokenizer."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded = _encode_texts(self.tokenizer, texts)
        return np.fromiter(chain.from_iterable(encoded), "<u4"), lengths_to_offsets(
            list(map(len, encoded))
        )


class _CachedWordEncoder:
    """Encoder for byte-level tokenizers that caches token ids per word without changing the output.

    The cache is a fixed-size, direct-mapped table. Each slot holds a word's bytes, which are
    compared in full, and its token ids. Words too long for a slot are never cached.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        vocabulary = tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self.token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        id_dtype = np.min_scalar_type(len(self.token_bytes))
        slot_dtype = [
            ("ids", id_dtype, _SLOT_IDS),
            ("length", id_dtype),
            ("key", "<u8", _KEY_BYTES // 8),
        ]
        self.table = np.zeros(1 << _SLOT_BITS, slot_dtype)
        self.breaks = _WordBoundaries(
            map(str, tokenizer.get_added_tokens_decoder().values())
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = get_bytes_and_offsets(texts)
        is_boundary = self.breaks.find(data)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        chunks = (
            boundaries[i : i + _WORDS_PER_STEP + 1]
            for i in range(0, len(boundaries), _WORDS_PER_STEP)
        )
        encoded = (
            self._look_up(data[chunk[0] : chunk[-1]], chunk - chunk[0])
            for chunk in chunks
        )
        ids, lengths = map(np.concatenate, zip(*encoded))
        return (
            ids.astype("<u4"),
            lengths_to_offsets(lengths)[np.searchsorted(boundaries, text_offsets)],
        )

    def _look_up(
        self, data: np.ndarray, boundaries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and token count of each word, encoding and caching any misses."""
        keys, slots = _compute_keys_and_slots(data, boundaries)
        entries = self.table.take(slots)
        lengths = entries["length"].astype(np.int64)
        misses = np.flatnonzero(reduce(or_, (entries["key"] ^ keys).T))

        missed_words = (
            to_binary_array(data, boundaries).take(misses).dictionary_encode()
        )
        new_ids, new_offsets = self._encode_words(missed_words.dictionary)
        dict_indices = missed_words.indices.to_numpy()
        lengths[misses] = np.diff(new_offsets)[dict_indices]
        # Gather from one buffer: misses point to the new ids, and hits to their cache entries.
        id_buffer = np.concatenate((new_ids, entries.view(new_ids.dtype)))
        starts = np.arange(
            len(new_ids), len(id_buffer), entries.itemsize // id_buffer.itemsize
        )
        starts[misses] = new_offsets[dict_indices]

        cacheable = misses[
            (boundaries[misses + 1] - boundaries[misses] < _KEY_BYTES)
            & (lengths[misses] <= _SLOT_IDS)
        ]
        new_entries = entries[cacheable]
        new_entries["key"], new_entries["length"] = keys[cacheable], lengths[cacheable]
        new_entries["ids"] = id_buffer.take(
            starts[cacheable, None] + np.arange(_SLOT_IDS), mode="clip"
        )
        raw_dtype = f"V{self.table.itemsize}"
        self.table.view(raw_dtype)[slots[cacheable]] = new_entries.view(raw_dtype)
        return id_buffer.take(concat_ranges(starts, lengths)), lengths

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode words in concatenated batches, then split the ids per word by token byte length."""
        data, offsets = get_bytes_and_offsets(words)
        is_text_boundary = ~self.breaks.find(data)[offsets]
        is_text_boundary[::_WORDS_PER_TEXT] = True
        encoded = _encode_texts(
            self.tokenizer,
            to_binary_array(data, offsets[is_text_boundary]).cast(pa.string()),
        )
        ids = np.fromiter(chain.from_iterable(encoded), self.table["ids"].dtype)
        return ids, np.searchsorted(lengths_to_offsets(self.token_bytes[ids]), offsets)


def _encode_texts(tokenizer: Tokenizer, texts: pa.Array) -> list[list[int]]:
    encodings = tokenizer.encode_batch_fast(texts.to_pylist(), add_special_tokens=False)
    return [encoding.ids for encoding in encodings]


def _compute_keys_and_slots(
    data: np.ndarray, boundaries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's cache key (its leading bytes, zero-padded) and cache slot.

    Byte 255 never occurs in UTF-8, so adding 1 to every byte distinguishes data from padding.
    """
    shifted = np.concatenate((data + 1, np.zeros(_KEY_BYTES, np.uint8)))
    byte_windows = np.ndarray(len(data), f"V{_KEY_BYTES}", shifted, strides=1)
    keys = byte_windows[boundaries[:-1]].view("<u8").reshape(-1, _KEY_BYTES // 8)
    keys &= _KEY_MASKS.take(np.diff(boundaries), axis=0, mode="clip")
    hashes = reduce(
        lambda acc, key_part: (acc ^ key_part) * HASH_MULTIPLIER, keys.T, np.uint64(0)
    )
    return keys, (mix_hashes(hashes) >> np.uint64(64 - _SLOT_BITS)).view(np.int64)


class _WordBoundaries:
    """Finds offsets in UTF-8 text where a byte-level tokenizer is guaranteed to split.

    It splits where whitespace follows non-whitespace and where a non-letter follows a letter,
    except inside an added token. Only one- and two-byte characters are checked, since missing a
    boundary is harmless.
    """

    def __init__(self, added_tokens: Iterable[str]):
        visible_flag, letter_flag = 1, 2
        # Character class lookup tables: ``_endings`` classifies the character ending in a byte pair,
        # and ``_openings`` holds the classes after which a byte starts a new word.
        self._endings = np.zeros((256, 256), np.uint8)
        self._openings = np.zeros(256, np.uint8)
        for character in map(chr, range(0x800)):
            if character.isprintable() and not character.isspace():
                self._endings[(..., *character.encode())] = (
                    visible_flag | letter_flag * character.isalpha()
                )
        self._openings[list((string.punctuation + string.digits).encode())] = (
            letter_flag
        )
        self._openings[list(string.whitespace.encode())] = visible_flag
        for token in added_tokens:
            self._openings[list(token.encode())] = 0

    def find(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of word boundaries over all byte offsets, including the end offset."""
        byte_pairs = data.astype(np.uint16)
        byte_pairs[1:] |= byte_pairs[:-1] << 8
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._endings.take(byte_pairs[:-1]) & self._openings.take(
            data[1:]
        )
        return is_boundary


@cached_while_busy
def _load_encoder(definition: str) -> _GenericEncoder | _CachedWordEncoder:
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return (
        _CachedWordEncoder(tokenizer)
        if _splits_at_spaces(definition)
        else _GenericEncoder(tokenizer)
    )


def _splits_at_spaces(definition: str) -> bool:
    """Return whether the tokenizer is a plain byte-level BPE whose tokens never cross word boundaries."""
    config = json.loads(definition)
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    unsupported_options = (
        "dropout",
        "unk_token",
        "continuing_subword_prefix",
        "end_of_word_suffix",
    )
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and "merges" in model
        and not any(model.get(option) for option in unsupported_options)
        and all(_is_plain_token(token) for token in config["added_tokens"])
    )


def _is_plain_token(token: dict) -> bool:
    is_context_sensitive = token["lstrip"] or token["rstrip"] or token["single_word"]
    return token["content"].isascii() and not is_context_sensitive
