"""Pipeline that converts raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the directory containing the
``labels`` and ``benchmark`` tables. Every stage except the last only filters rows and preserves
the input columns, including any extra ones. All stages support empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from ringback.llm.contamination import drop_contaminated
from ringback.llm.corpus import read_table
from ringback.llm.exact import drop_exact_duplicates
from ringback.llm.jaccard import drop_near_duplicates
from ringback.llm.packing import assemble_sequences, tokenize_into_pieces, pack_pieces
from ringback.llm.quality import drop_low_quality, train_line_model
from ringback.llm.steps import store
from ringback.llm.tokens import Encoder
from ringback.session import build_session
from ringback.sources.scratch import scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the line classifier, including those with null or blank text."""
    return drop_low_quality(
        docs, train_line_model(docs, read_table(spark, sf_dir, "labels"))
    )


def deduplicate_exactly(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace and keeping the smallest id (nulls last)."""
    return drop_exact_duplicates(docs)


def deduplicate_nearly(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (80% Jaccard on five-word shingles)."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark passages."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with token ids and position in a 1,024-token sequence."""
    pieces = tokenize_into_pieces(docs, Encoder(spark)).select(
        "doc_id", "piece", "start", "length", crc32("ids").alias("ids_crc32"), "ids"
    )
    return pack_pieces(pieces).select(
        *pieces.drop("ids").columns, "sequence_id", "offset", "ids"
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", deduplicate_exactly),
    ("ngram_jaccard_join", deduplicate_nearly),
    ("benchmark_decontamination", decontaminate),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name.replace("_", "-"))
    return docs


def main() -> None:
    """Run the pipeline from the command line and write one row per training sequence."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument(
        "--source", required=True, help="folder holding <table>.parquet"
    )
    parser.add_argument("--target", required=True, help="new folder for the sequences")
    options = parser.parse_args()
    spark = build_session("corpus-pipeline")
    with scratch_scope(spark):
        assemble_sequences(run(spark, options.source)).write.parquet(options.target)


if __name__ == "__main__":
    main()
