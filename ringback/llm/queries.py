"""Queries that run each operator with production settings on the tables in a corpus directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    lit,
    lower,
    octet_length,
    sha2,
    size,
    sort_array,
)

from ringback.llm.contamination import measure_contamination
from ringback.llm.corpus import id_fold, read_table, table_path, text_or_empty
from ringback.llm.exact import StreamDeduplicator
from ringback.llm.jaccard import find_near_duplicates
from ringback.llm.language import identify_languages, train_filters
from ringback.llm.packing import tokenize_into_pieces, pack_pieces
from ringback.llm.postings import PositionalIndex
from ringback.llm.quality import score_quality, train_line_model
from ringback.llm.repeats import remove_repeated_passages
from ringback.llm.sharding import assign_shards
from ringback.llm.token_store import TokenStore
from ringback.llm.tokens import Encoder
from ringback.sources.scratch import scratch_path


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, holding out one of four folds from training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = id_fold(4).eqNullSafe(2)
    predictions = identify_languages(
        documents, train_filters(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate passages of 50 or more words, keeping the first occurrence."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained among its exact duplicates, ignoring whitespace."""
    source_path = table_path(data_dir, "documents")
    state_dir = scratch_path(spark, "exact-copies")
    deduplicator = StreamDeduplicator(spark, source_path, state_dir)
    deduplicator.catch_up()
    return deduplicator.decisions().select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        lower(F.hex("digest")).alias("text_sha256"),
    )


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a position in one of 16 shuffled shards with equal row counts."""
    manifest = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(text_or_empty()).cast("bigint") + 1).alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
        lit("rows").alias("law"),
    )
    order_by = [col(name) for name in ("doc_id", "text_crc32", "size")]
    assignments = assign_shards(manifest, 16, order=order_by)
    # Only key-based sharding can determine a row's shard after another shard is added.
    return assignments.withColumn("grown_shard", lit(None).cast("int"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document, holding out one of five label folds from training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = id_fold(5).eqNullSafe(0)
    model = train_line_model(
        documents, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored = score_quality(documents, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark, and hash the matched item ids."""
    documents = read_table(spark, data_dir, "documents")
    index = PositionalIndex.build(documents, scratch_path(spark, "postings"))
    item_ids = sort_array(col("item_ids").cast("array<string>"))
    return measure_contamination(
        index, read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join(item_ids, ","), 256).alias("items_sha256"),
        "contaminated",
    )


def sequence_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position and checksum of each document piece in the packed training sequences."""
    pieces = tokenize_into_pieces(
        read_table(spark, data_dir, "documents"), Encoder(spark)
    )
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token store and read back each document's location, length and checksum."""
    documents = read_table(spark, data_dir, "documents")
    token_store = TokenStore.write(
        documents, scratch_path(spark, "tokens"), Encoder(spark)
    )
    return token_store.documents().withColumn("ids_crc32", crc32("ids")).drop("ids")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by Jaccard similarity >= 0.85 on four-word shingles."""
    clusters = find_near_duplicates(
        read_table(spark, data_dir, "documents"), width=4, threshold=0.85
    )
    return clusters.select("doc_id", "n_shingles", "component_id")
