"""Pack documents into training sequences, splitting only those that exceed the capacity.

Only the histogram of piece lengths is collected to the driver. The bin-packing plan built from it
maps rank ranges to sequences, and each piece joins to it by its rank among pieces of equal length.
"""

from __future__ import annotations

from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from ringback.llm.batches import (
    to_binary_array,
    map_slices,
    lengths_to_offsets,
    parent_indices,
)
from ringback.llm.bins import Placement, plan_bins
from ringback.llm.corpus import document_id, text_or_empty
from ringback.llm.numbering import add_row_numbers
from ringback.llm.steps import store
from ringback.llm.tokens import Encoder

SEQUENCE_CAPACITY = 1024


def tokenize_into_pieces(
    documents: DataFrame, encoder: Encoder, capacity: int = SEQUENCE_CAPACITY
) -> DataFrame:
    """Tokenize each row and split it into pieces of ``capacity`` tokens; the first may be shorter.

    Returns ``doc_id``, the zero-based ``piece`` index, its ``start`` in the document, its
    ``length``, and its ``ids`` as little-endian uint32. Null or empty text yields only the end
    token. Duplicate rows and rows with a null id are processed like any other.
    """
    return map_slices(
        documents.select(document_id(), text_or_empty()),
        partial(_tokenize_and_split_batch, encoder, capacity),
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_CAPACITY) -> DataFrame:
    """Add or overwrite each piece's ``sequence_id`` and its ``offset`` within that sequence.

    Both start at 0 and have no gaps. Pieces of equal ``length`` are ordered by a hash of their
    columns, so the result does not depend on the order or partitioning of the input.
    """
    pieces = store(pieces, "pieces")
    histogram = dict(
        pieces.groupBy("length").count().orderBy("length").take(capacity + 1)
    )
    placements = _plan_placements(pieces, histogram, capacity)
    ranked, _ = add_row_numbers(pieces, [col("length"), xxhash64("*")])

    relative_rank = col("number") - col("first_rank")
    is_in_range = (relative_rank >= 0) & (relative_rank < col("bins") * col("per_bin"))
    sequence_id = col("first_bin") + call_function("div", relative_rank, "per_bin")
    offset = col("offset") + relative_rank % col("per_bin") * col("size")
    packed_row = (
        col("row").withField("sequence_id", sequence_id).withField("offset", offset)
    )
    return (
        ranked.join(
            broadcast(placements), (col("row.length") == col("size")) & is_in_range
        )
        .select(packed_row.alias("row"))
        .select("row.*")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            token_ids.alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def _plan_placements(
    pieces: DataFrame, histogram: dict[int, int], capacity: int
) -> DataFrame:
    """Build the packing plan with global ranks by length. Its size is bounded by capacity alone."""
    rank_offsets = dict(zip(histogram, accumulate(histogram.values(), initial=0)))
    rows = [
        placement._replace(
            first_rank=rank_offsets[placement.size] + placement.first_rank
        )._asdict()
        for placement in plan_bins(histogram, capacity)
    ]
    schema = pa.schema((name, pa.int64()) for name in Placement._fields)
    return pieces.sparkSession.createDataFrame(pa.Table.from_pylist(rows, schema))


def _tokenize_and_split_batch(
    encoder: Encoder, capacity: int, batch: pa.RecordBatch
) -> pa.RecordBatch:
    token_ids, token_counts = encoder.encode(batch["text"])
    piece_counts = -(-token_counts // capacity)
    doc_indices = parent_indices(piece_counts)
    piece_indices = (
        np.arange(len(doc_indices)) - lengths_to_offsets(piece_counts)[doc_indices]
    )
    ends = (
        token_counts[doc_indices]
        - (piece_counts[doc_indices] - 1 - piece_indices) * capacity
    )
    lengths = np.minimum(ends, capacity)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": ends - lengths,
            "length": lengths,
            "ids": to_binary_array(token_ids, lengths_to_offsets(lengths)),
        }
    )
