"""Score document quality with a conditional random field that labels each line good or bad."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from ringback.llm.batches import (
    to_binary_array,
    get_bytes_and_offsets,
    map_slices,
    map_texts,
    parent_indices,
    run_bounds,
)
from ringback.llm.corpus import IDENTITY_COLUMNS, document_id, select_identity_and_text
from ringback.llm.crf import LinearChainCRF, fit_crf
from ringback.llm.lines import NUM_FEATURES, extract_line_features, add_context_features

QUALITY_THRESHOLD = 0.3

# Concatenate this many documents per training chain, so that the model sees label transitions.
_DOCUMENTS_PER_CHAIN = 2


def train_line_model(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 5_000,
    max_lines: int = 100_000,
) -> LinearChainCRF:
    """Fit the model to ``labels`` (``doc_id``, ``quality``). Lines inherit their document's label.

    Labels that are null, conflict or have no matching document are ignored. If none remain, the
    model predicts a probability of 0.5 for every line.

    Args:
        max_documents: Maximum number of labelled ids to sample, by hash, for training.
        max_lines: Maximum number of training lines, which bounds memory usage during fitting.
    """
    sample = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy(document_id())
        .agg(
            F.min("quality").cast("int").alias("label"),
            F.max("quality").alias("highest"),
        )
        .filter(col("label") == col("highest"))
        .join(documents.select(document_id()).distinct(), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_documents)
    )
    labelled = (
        select_identity_and_text(
            documents.select("doc_id", "text").join(broadcast(sample), "doc_id", "semi")
        )
        .distinct()
        .join(broadcast(sample), "doc_id")
        .select(xxhash64(*IDENTITY_COLUMNS).alias("document"), "label", "text")
    )
    schema = "document bigint, line bigint, label int, features binary"
    lines = map_slices(labelled, _extract_labelled_lines, schema).orderBy(
        "document", "line"
    )
    return _fit_line_model(lines.limit(max_lines).toArrow())


def quality_score(text: Column, model: LinearChainCRF) -> Column:
    """Return the mean probability that a text's lines are good, weighted by byte length.

    Blank lines are skipped. A text that is null or has only blank lines scores 0.
    """
    return map_texts(text, partial(_score_texts, model), "double")


def score_quality(
    documents: DataFrame, model: LinearChainCRF, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Add or overwrite ``score`` and ``predicted`` (1 if ``score >= threshold``, else 0)."""
    scored = documents.withColumn("score", quality_score(col("text"), model))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_low_quality(
    documents: DataFrame, model: LinearChainCRF, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Keep rows that score at least ``threshold``. Each row is scored on its text alone."""
    return documents.filter(quality_score(col("text"), model) >= threshold)


def _extract_labelled_lines(batch: pa.RecordBatch) -> pa.RecordBatch:
    lines = extract_line_features(batch["text"])
    doc_indices = parent_indices(lines.counts)
    features = lines.features.astype(np.float32).ravel()
    return pa.record_batch(
        {
            "document": batch["document"].take(doc_indices),
            "line": np.arange(len(doc_indices)),
            "label": batch["label"].take(doc_indices),
            "features": to_binary_array(
                features, np.arange(len(doc_indices) + 1) * NUM_FEATURES
            ),
        }
    )


def _fit_line_model(lines: pa.Table) -> LinearChainCRF:
    data, _ = get_bytes_and_offsets(lines["features"].combine_chunks())
    doc_offsets = run_bounds(lines["document"].to_numpy())
    chain_lengths = np.diff(
        np.append(doc_offsets[:-1:_DOCUMENTS_PER_CHAIN], len(lines))
    )
    features = add_context_features(
        data.view(np.float32).reshape(-1, NUM_FEATURES), chain_lengths
    )
    return fit_crf(features, lines["label"].to_numpy(), chain_lengths)


def _score_texts(model: LinearChainCRF, texts: pa.Array) -> pa.Array:
    lines = extract_line_features(texts)
    prob_good = model.infer(
        add_context_features(lines.features, lines.counts), lines.counts
    ).marginals
    doc_indices = parent_indices(lines.counts)
    good_bytes = np.bincount(doc_indices, prob_good * lines.sizes, len(texts))
    total_bytes = np.bincount(doc_indices, lines.sizes, len(texts))
    return pa.array((good_bytes / np.maximum(total_bytes, 1)).clip(0, 1))
