"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its typical n-grams. The filters share hash functions and are
interleaved by slot, so one lookup returns a bitmask of all languages that contain an n-gram.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, greatest, lit

from ringback.llm.batches import (
    SLICE_BYTES,
    map_texts,
    lengths_to_offsets,
    parent_indices,
    run_bounds,
    add_package_to_worker_path,
    slice_batch,
)
from ringback.llm.steps import store
from ringback.llm.words import hash_windows

UNDETERMINED = "und"

_NGRAM_SIZES = (1, 2, 3, 4)
_PROBE_SHIFTS = (0, 32)
_SPACE = ord(" ")

# The filters are broadcast to every executor, so reject input with more labels than this.
_MAX_LANGUAGES = 1024

# Maximum number of partial counts that a task buffers before merging them.
_MAX_PENDING_COUNTS = 32

# Lookup table: row m holds the eight bits of byte m, least significant first.
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)

_NgramCounts = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageFilters:
    """Bloom filters for all languages, in descending order of training data size.

    Attributes:
        masks: Bit ``i % 8`` of ``masks[i // 8, slot]`` stores that slot for language ``i``.
        false_positive_rates: The estimated false positive rate of each filter.
    """

    languages: Sequence[str]
    masks: np.ndarray
    false_positive_rates: np.ndarray

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Predict each text's language, scored by the estimated fraction of matching n-grams."""
        totals, hits = self._count_hits(texts)
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            valid = totals > 0
            fp_rates = self.false_positive_rates
            hit_rates = (hits[valid] / totals[valid, None] - fp_rates) / np.maximum(
                1 - fp_rates, 1e-9
            )
            labels[valid] = np.array(self.languages, object)[
                hit_rates.clip(0, 1).argmax(axis=1)
            ]
            scores[valid] = hit_rates.max(axis=1).clip(0, 1)
        columns = [pa.array(labels, pa.string()), pa.array(scores)]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])

    def _count_hits(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's total n-gram count and its Bloom filter hit count per language."""
        totals = np.zeros(len(texts), np.int64)
        hits = np.zeros((len(texts), 8 * len(self.masks)), np.int64)
        for text_idx, ngrams in _iter_ngram_hashes(texts):
            totals += np.bincount(text_idx, minlength=len(texts))
            slots = _probe_slots(ngrams, self.masks.shape[1])
            for byte, masks in enumerate(self.masks):
                hit_masks = np.bitwise_and.reduce(masks[slots])
                mask_counts = np.bincount(
                    text_idx * 256 + hit_masks, minlength=256 * len(texts)
                )
                hits[:, 8 * byte : 8 * byte + 8] += (
                    mask_counts.reshape(-1, 256) @ _BYTE_TO_BITS
                )
        return totals, hits[:, : len(self.languages)]


def train_filters(
    training_data: DataFrame,
    slot_bits: int = 21,
    min_freq: float = 1e-6,
    min_ratio: float = 0.3,
) -> LanguageFilters:
    """Train one Bloom filter per language, skipping rows with a null ``text`` or ``lang``.

    Args:
        slot_bits: Each filter has ``2 ** slot_bits`` bits.
        min_freq: The minimum relative frequency within a language for an n-gram to be stored. Its
            reciprocal bounds the number of n-grams per language.
        min_ratio: The minimum ratio of an n-gram's frequency to its highest frequency in any
            language. Without it, foreign quotations would put every n-gram into every filter.
    """
    add_package_to_worker_path(training_data.sparkSession)
    counts = store(
        training_data.select(col("lang").cast("string"), col("text").cast("string"))
        .dropna()
        .mapInArrow(_count_ngrams, "lang string, gram bigint, uses bigint")
        .groupBy("lang", "gram")
        .agg(F.sum("uses").alias("uses")),
        "ngram-counts",
    )
    totals = counts.groupBy("lang").agg(F.sum("uses").alias("total"))
    top_languages = totals.orderBy(desc("total"), "lang").take(_MAX_LANGUAGES + 1)
    if len(top_languages) > _MAX_LANGUAGES:
        raise ValueError(f"The lang column has more than {_MAX_LANGUAGES} values")
    languages = [row.lang for row in top_languages]

    def build_filter(ngrams: pa.Table) -> pa.Table:
        bits = np.zeros(1 << slot_bits, bool)
        bits[_probe_slots(ngrams["gram"].to_numpy().view(np.uint64), len(bits))] = True
        return pa.table(
            {"lang": ngrams["lang"][:1], "bits": [np.packbits(bits).tobytes()]}
        )

    frequency = col("uses") / col("total")
    filters = (
        counts.join(broadcast(totals), "lang")
        .withColumn("highest", F.max(frequency).over(Window.partitionBy("gram")))
        .filter(frequency >= greatest(lit(min_freq), min_ratio * col("highest")))
        .select("lang", "gram")
        .groupBy("lang")
        .applyInArrow(build_filter, "lang string, bits binary")
    )
    return _interleave_filters(languages, dict(filters.collect()), 1 << slot_bits)


def identify_languages(documents: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add or overwrite the ``lang_pred`` and ``score`` (0 to 1) columns.

    Predicts the language with the highest n-gram hit rate, corrected for false positives. Ties go
    to the language with more training data. A text that is null or has no letters gets ``und`` with
    score 0, as does every text if no languages were trained.
    """
    filters_bc = documents.sparkSession.sparkContext.broadcast(filters)
    prediction = map_texts(
        col("text"),
        lambda texts: filters_bc.value.predict(texts),
        "lang_pred string, score double",
    )
    return documents.withColumns(
        {name: prediction[name] for name in ("lang_pred", "score")}
    )


def _interleave_filters(
    languages: list[str], filters: dict[str, bytes], num_slots: int
) -> LanguageFilters:
    masks = np.zeros(((len(languages) + 7) // 8, num_slots), np.uint8)
    fp_rates = np.zeros(len(languages))
    for language, packed in filters.items():
        language_idx = languages.index(language)
        bits = np.unpackbits(np.frombuffer(packed, np.uint8), count=num_slots)
        masks[language_idx // 8] |= bits << language_idx % 8
        fp_rates[language_idx] = bits.mean() ** len(_PROBE_SHIFTS)
    return LanguageFilters(languages, masks, fp_rates)


def _probe_slots(ngrams: np.ndarray, num_slots: int) -> np.ndarray:
    return np.stack(
        [(ngrams.view(np.int64) >> shift) & (num_slots - 1) for shift in _PROBE_SHIFTS]
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts_by_language: dict[str, list[_NgramCounts]] = defaultdict(list)
        for batch_slice in slice_batch(batch):
            for language in batch_slice["lang"].unique().to_pylist():
                texts = batch_slice["text"].filter(
                    pc.equal(batch_slice["lang"], language)
                )
                _accumulate_ngram_counts(texts, counts_by_language[language])
        for language, partial_counts in counts_by_language.items():
            ngrams, counts = _merge_counts(partial_counts)
            languages = pa.repeat(language, len(ngrams))
            yield pa.record_batch({"lang": languages, "gram": ngrams, "uses": counts})


def _accumulate_ngram_counts(
    texts: pa.Array, partial_counts: list[_NgramCounts]
) -> None:
    for _, ngrams in _iter_ngram_hashes(texts):
        partial_counts.append(np.unique(ngrams.view(np.int64), return_counts=True))
        if len(partial_counts) > _MAX_PENDING_COUNTS:
            partial_counts[:] = [_merge_counts(partial_counts)]


def _merge_counts(partial_counts: list[_NgramCounts]) -> _NgramCounts:
    ngrams, counts = map(np.concatenate, zip(*partial_counts))
    order = np.argsort(ngrams, kind="stable")
    starts = run_bounds(ngrams[order])[:-1]
    return ngrams[order[starts]], np.add.reduceat(counts[order], starts)


def _iter_ngram_hashes(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the text indices and hashes of all n-grams, in chunks of bounded size.

    Texts are lower-cased, and each run of non-letter characters is collapsed to one space.
    """
    padded = [f" {text.lower()} " for text in texts.to_pylist()]
    starts = lengths_to_offsets(list(map(len, padded)))[:-1]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    is_letter = _build_letter_mask()[code_points]
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[starts] = True
    code_points = np.where(is_letter, code_points, _SPACE)[keep_mask]
    text_idx = parent_indices(np.add.reduceat(keep_mask, starts, dtype=np.int32))
    for start, width in product(range(0, len(code_points), SLICE_BYTES), _NGRAM_SIZES):
        chunk = slice(start, start + SLICE_BYTES + width - 1)
        ngrams = hash_windows(code_points[chunk].astype(np.uint64), width)
        start_text_idx = text_idx[chunk][: len(ngrams)]
        end_text_idx = text_idx[chunk][width - 1 :]
        valid = (
            code_points[chunk] != _SPACE
            if width == 1
            else start_text_idx == end_text_idx
        )
        yield start_text_idx[valid], ngrams[valid]


@cache
def _build_letter_mask() -> np.ndarray:
    return np.fromiter(
        (chr(code_point).isalpha() for code_point in range(sys.maxunicode + 1)), bool
    )
