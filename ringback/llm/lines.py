"""Language-independent feature extraction for lines of text."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ringback.llm.batches import (
    get_bytes_and_offsets,
    lengths_to_offsets,
    parent_indices,
)
from ringback.llm.words import hash_windows, hash_words, split_words

# Character classes whose byte ratios are used as features. Unlisted bytes form one extra class.
_CHAR_CLASSES = {
    "lower": string.ascii_lowercase.encode() + bytes(range(128, 256)),
    "upper": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "space": string.whitespace.encode(),
    "stop": b".?",
    "pause": b",;:'\"()-",
    "shout": b"!",
}
_BYTE_TO_CHAR_CLASS = np.full(256, len(_CHAR_CLASSES), np.uint8)
for _number, _members in enumerate(_CHAR_CLASSES.values()):
    _BYTE_TO_CHAR_CLASS[list(_members)] = _number

_SHORT_WORD_LENGTH = 3
_PHRASE_WORDS = 3

NUM_FEATURES = len(_CHAR_CLASSES) + 9


@dataclass(frozen=True)
class LineFeatures:
    """Non-blank line counts per text, with the byte length and feature vector of each line."""

    counts: np.ndarray
    sizes: np.ndarray
    features: np.ndarray


def extract_line_features(texts: pa.Array) -> LineFeatures:
    """Compute character, word and repetition features for each non-blank line."""
    raw_lines = pc.split_pattern(texts, "\n")
    lines = pc.ascii_trim_whitespace(raw_lines.flatten())
    has_content = pc.not_equal(lines, "")
    lines = lines.filter(has_content)
    line_to_text = pc.list_parent_indices(raw_lines).filter(has_content).to_numpy()

    data, offsets = get_bytes_and_offsets(lines)
    sizes = np.diff(offsets)
    num_classes = len(_CHAR_CLASSES) + 1
    class_counts = np.bincount(
        parent_indices(sizes) * num_classes + _BYTE_TO_CHAR_CLASS[data],
        minlength=len(lines) * num_classes,
    )
    features = np.column_stack(
        (
            np.sqrt(class_counts.reshape(-1, num_classes) / sizes[:, None]),
            np.log(sizes) / 5,
            np.isin(data[offsets[:-1]], list(_CHAR_CLASSES["upper"])),
            np.isin(data[offsets[1:] - 1], list(_CHAR_CLASSES["stop"])),
            *_extract_word_features(lines, line_to_text),
        )
    )
    return LineFeatures(
        np.bincount(line_to_text, minlength=len(texts)), sizes, features
    )


def add_context_features(features: np.ndarray, chain_lengths: np.ndarray) -> np.ndarray:
    """Concatenate each line's features with those of the previous and next lines in its chain.

    Each of the three blocks ends in a 1 if that line exists, and is all zeros otherwise.
    """
    current = np.column_stack((features, np.ones(len(features))))
    previous = np.roll(current, 1, axis=0)
    following = np.roll(current, -1, axis=0)
    offsets = lengths_to_offsets(chain_lengths[chain_lengths > 0])
    previous[offsets[:-1]] = 0
    following[offsets[1:] - 1] = 0
    return np.hstack((current, previous, following))


def _extract_word_features(
    lines: pa.Array, line_to_text: np.ndarray
) -> list[np.ndarray]:
    words, word_counts = split_words(lines)
    hashes = hash_words(words)
    word_to_line = parent_indices(word_counts)
    sizes = pc.binary_length(words).to_numpy()
    positions = np.arange(len(words)) - lengths_to_offsets(word_counts)[word_to_line]

    repeats_previous = (positions > 0) & (hashes == np.roll(hashes, 1))
    ngram_ends = np.flatnonzero(positions >= _PHRASE_WORDS - 1)
    ngram_hashes = hash_windows(hashes, _PHRASE_WORDS)[ngram_ends - (_PHRASE_WORDS - 1)]
    _, first_indices = np.unique(
        ngram_hashes + line_to_text[word_to_line[ngram_ends]].astype(np.uint64),
        return_index=True,
    )
    ends_duplicate_ngram = np.zeros(len(words), bool)
    ends_duplicate_ngram[np.delete(ngram_ends, first_indices)] = True

    is_short = (sizes > 1) & (sizes <= _SHORT_WORD_LENGTH)
    word_features = (
        np.log(sizes),
        sizes == 1,
        is_short,
        repeats_previous,
        ends_duplicate_ngram,
    )
    return [
        np.bincount(word_to_line, values, len(lines)) / word_counts
        for values in word_features
    ]
