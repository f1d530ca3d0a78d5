"""Exact substring deduplication of long passages using a sparse suffix array.

Suffixes are sampled only at minimisers, about one word in sixteen. Suffixes with a unique prefix
are filtered out by key alone. The rest are sorted globally and compared with adjacent suffixes,
and the matches are extended in both directions.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_set,
    count,
    md5,
    row_number,
    sort_array,
    struct,
    unhex,
)

from ringback.llm.batches import map_slices
from ringback.llm.corpus import document_key, hint_hash_join, select_identity_and_text
from ringback.llm.steps import store
from ringback.llm.suffixes import (
    KEYS_SCHEMA,
    MATCHES_SCHEMA,
    SUFFIXES_SCHEMA,
    SuffixSampler,
)
from ringback.llm.words import split_words
from ringback.operators.joins import skew_join

MIN_WORDS = 50

_WORD_PATTERN = re.compile(r"\S+", re.ASCII)
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_RESULT_SCHEMA = (
    "doc_id bigint, n_words bigint, n_repeated bigint, n_removed bigint, "
    "removed array<struct<start: bigint, end: bigint>>, text string"
)

_Span = tuple[int, int]


def remove_repeated_passages(
    documents: DataFrame, min_words: int = MIN_WORDS, key_words: int | None = None
) -> DataFrame:
    """Remove every sequence of ``min_words`` words that occurs earlier, in any document.

    Words are split on ASCII whitespace and compared by case-sensitive hash. Occurrences are ordered
    by id (nulls last), text hash and position. Rows with the same id and text count as one
    document, and each gets the same result. Null text is treated as empty.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_repeated`` (words in any occurrence
    of a repeated sequence), ``n_removed`` (words in occurrences after the first), ``removed``
    (end-exclusive spans in code points) and the remaining ``text``.

    Args:
        key_words: Minimiser length, by default two fifths of ``min_words``. Only affects speed.
    """
    sampler = SuffixSampler(min_words, key_words or max(2 * min_words // 5, 1))
    texts = select_identity_and_text(documents)
    keyed_texts = texts.select(document_key(), "text")
    candidates = keyed_texts.dropDuplicates(["document"]).join(
        _find_shared_minimisers(texts, sampler), "document"
    )
    suffixes = map_slices(
        candidates.select("document.*", "*"), sampler.suffixes, SUFFIXES_SCHEMA
    )
    # Sorting by location too lets range partitioning split identical suffixes, avoiding skew.
    suffix_array = suffixes.orderBy("right", "doc_id", "text_hash", "position")
    matches = suffix_array.mapInArrow(sampler.matches, MATCHES_SCHEMA).select(
        document_key(),
        struct("start", "end", "later").alias("span"),
        unhex(md5("window")).alias("window"),
    )
    spans = store(
        _collect_spans_by_document(store(matches, "suffix-matches")), "repeated-spans"
    )
    with_spans = keyed_texts.join(hint_hash_join(spans), "document", "left")
    return map_slices(
        with_spans.select("document.doc_id", "text", "spans"),
        _remove_spans_from_batch,
        _RESULT_SCHEMA,
    )


def _find_shared_minimisers(texts: DataFrame, sampler: SuffixSampler) -> DataFrame:
    """Return, per ``document``, the ``positions`` of minimisers whose key occurs more than once."""
    keys = store(map_slices(texts, sampler.keys, KEYS_SCHEMA), "minimisers")
    shared_keys = keys.groupBy("key").count().filter(col("count") > 1).select("key")
    occurrences = skew_join(
        keys, store(shared_keys, "shared-keys"), ["key"], "left_semi", ["doc_id"]
    )
    positions = occurrences.groupBy(document_key()).agg(
        collect_set("position").alias("positions")
    )
    return store(positions, "shared-minimisers")


def _collect_spans_by_document(matches: DataFrame) -> DataFrame:
    """Resolve duplicates across blocks and collect the sorted spans of each document.

    Each block emits at most one row per distinct ``window``.
    """
    window_spec = Window.partitionBy("window")
    sort_keys = asc_nulls_last("document.doc_id"), "document.text_hash", "span.start"
    is_later = row_number().over(window_spec.orderBy(*sort_keys)) > 1
    cross_block_spans = (
        matches.filter(col("window").isNotNull())
        .withColumns({"later": is_later, "copies": count("*").over(window_spec)})
        .filter(col("copies") > 1)
        .select("document", col("span").withField("later", col("later")).alias("span"))
    )
    within_block_spans = matches.filter(col("window").isNull()).drop("window")
    spans = within_block_spans.unionByName(cross_block_spans)
    return spans.groupBy("document").agg(sort_array(collect_set("span")).alias("spans"))


def _remove_spans_from_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    n_repeated = []
    n_removed = []
    removed_spans = []
    cleaned_texts = []
    for text, spans in zip(batch["text"].to_pylist(), batch["spans"].to_pylist()):
        repeated_spans = _merge_spans(
            (span["start"], span["end"]) for span in spans or ()
        )
        later_spans = _merge_spans(
            (span["start"], span["end"]) for span in spans or () if span["later"]
        )
        code_point_spans = _to_code_point_spans(text, later_spans)
        n_repeated.append(sum(end - start for start, end in repeated_spans))
        n_removed.append(sum(end - start for start, end in later_spans))
        removed_spans.append(code_point_spans)
        cleaned_texts.append(_remove_spans(text, code_point_spans))
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_words": split_words(batch["text"])[1],
            "n_repeated": n_repeated,
            "n_removed": n_removed,
            "removed": pa.array(removed_spans, _SPANS_TYPE),
            "text": cleaned_texts,
        }
    )


def _merge_spans(sorted_spans: Iterable[_Span]) -> list[_Span]:
    merged: list[_Span] = []
    for start, end in sorted_spans:
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged


def _to_code_point_spans(text: str, word_spans: list[_Span]) -> list[_Span]:
    words = list(_WORD_PATTERN.finditer(text)) if word_spans else []
    return [(words[start].start(), words[end - 1].end()) for start, end in word_spans]


def _remove_spans(text: str, spans: list[_Span]) -> str:
    bounds = [0, *(bound for span in spans for bound in span), len(text)]
    return "".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2]))
