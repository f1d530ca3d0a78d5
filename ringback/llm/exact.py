"""Incremental exact deduplication of a document directory, using stateful streaming.

Texts are duplicates if they are identical after collapsing each run of ASCII whitespace to one
space. State is stored in RocksDB and never expires. For each digest it holds the smallest id seen
and a *locator* (file path and row index) instead of the text. A row with a known digest is a
candidate, confirmed as a duplicate only by a byte comparison with the text at the locator.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, isnull, regexp_replace, struct
from pyspark.sql.streaming import DataStreamWriter

from ringback.llm.corpus import (
    IDENTITY_COLUMNS,
    hint_hash_join,
    select_identity_and_text,
    sha256,
    text_or_empty,
    exclude_documents,
)
from ringback.llm.steps import low_disk_usage, store, materialize_with_metrics
from ringback.operators.joins import lookup_join, skew_join
from ringback.session import default_settings
from ringback.sources.folders import Folder
from ringback.sources.scratch import scratch_path
from ringback.streaming.state import use_rocksdb_state_store

_DOCUMENTS_SCHEMA = "doc_id bigint, text string"
_ARRIVALS_SCHEMA = (
    "doc_id bigint, locator struct<file: string, row: bigint>, digest binary"
)

# The query stops once it has caught up, so executors need not keep its state stores loaded.
_STATE_STORE_UNLOAD_CONF = {"spark.sql.streaming.stateStore.unloadOnCommit": "true"}


class StreamDeduplicator:
    """Incrementally deduplicates the Parquet files under ``source``, which must be immutable.

    Args:
        home: The working directory for the ingestion log, state and checkpoints.
        digest: Hashes a text to its binary state key. Collisions slow processing, but never
            cause different texts to be treated as duplicates.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        home: str,
        digest: Callable[[Column], Column] = sha256,
    ):
        self.spark = spark
        self.source = str(source).rstrip("/")
        self.home = Folder(spark, home)
        self.digest = digest

    def catch_up(self, max_batch_bytes: int = 1 << 40) -> None:
        """Hash the texts in files added since the last call and update the state.

        Both queries resume from checkpoints, so each row is counted exactly once despite failures.
        """
        # Use a glob pattern so that the source can be either a single file or a directory.
        parent, separator, name = self.source.rpartition("/")
        arrivals = (
            self.spark.readStream.schema(_DOCUMENTS_SCHEMA)
            .options(recursiveFileLookup=True, maxBytesPerTrigger=max_batch_bytes)
            .option("maxFileAge", "36500d")
            .parquet(f"{parent}{separator}{{{name}}}")
            .select(
                "doc_id",
                _row_locator(),
                self.digest(_normalized_text()).alias("digest"),
            )
        )
        log_path = self.home.child("arrivals")
        self._run(
            arrivals.writeStream.format("parquet").option("path", log_path), "reading"
        )
        state = _first_per_digest(
            self.spark.readStream.schema(_ARRIVALS_SCHEMA).parquet(log_path)
        )
        self._run(state.writeStream.outputMode("update").format("noop"), "state")

    def decisions(self) -> DataFrame:
        """Return the deduplication decision for every ingested row, whether kept or dropped.

        Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``digest`` and ``locator``.
        Exactly one row per duplicate group is kept, regardless of arrival order: the one with the
        smallest id (nulls last), with ties broken by locator. Null text is treated as empty.
        """
        self.home.create_folder("arrivals")
        arrivals = self.spark.read.schema(_ARRIVALS_SCHEMA).parquet(
            self.home.child("arrivals")
        )
        state = _first_per_digest(arrivals) if arrivals.isEmpty() else self._state()
        matched = store(
            lookup_join(arrivals, state, "digest", ["locator"]), "digest-matches"
        )
        collisions, metrics = materialize_with_metrics(
            self._collisions(matched), "digest-collisions", rows=count("*")
        )
        if metrics["rows"]:
            matched = _resolve_hash_collisions(matched, collisions)
        return matched.select(
            "doc_id",
            col("first.doc_id").alias("keep_id"),
            "group_size",
            _is_first_occurrence().alias("kept"),
            "digest",
            "locator",
        )

    def _run(self, writer: DataStreamWriter, checkpoint_name: str) -> None:
        writer = writer.option("checkpointLocation", self.home.child(checkpoint_name))
        with use_rocksdb_state_store(self.spark), default_settings(
            self.spark, _STATE_STORE_UNLOAD_CONF
        ):
            query = writer.trigger(availableNow=True).start()
        query.awaitTermination()

    def _state(self) -> DataFrame:
        entries = self.spark.read.format("statestore").load(self.home.child("state"))
        return entries.select("key.*", "value.*").toDF("digest", "first", "group_size")

    def _collisions(self, matched: DataFrame) -> DataFrame:
        """Return candidates whose normalized text differs from their digest's representative."""
        candidates = matched.filter(col("group_size") > 1).drop("group_size")
        source = self.spark.read.schema(_DOCUMENTS_SCHEMA).parquet(
            self.source, recursiveFileLookup=True
        )
        texts = source.select(_row_locator(), "text").join(
            hint_hash_join(candidates), "locator"
        )
        texts = store(texts.withColumn("text", _normalized_text()), "hit-texts")
        originals = texts.filter(_is_first_occurrence()).select(
            "digest", col("text").alias("original")
        )
        pairs = skew_join(
            texts.filter(~_is_first_occurrence()),
            originals,
            ["digest"],
            "inner",
            ["locator"],
        )
        return pairs.filter(col("text") != col("original")).drop("original", "first")


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Deduplicate by normalized text, keeping the row with the smallest id (nulls last).

    Ties are broken arbitrarily and all columns are preserved. The stream reads the texts from a
    temporary copy.
    """
    spark = documents.sparkSession

    def find_duplicates() -> DataFrame:
        work_dir = scratch_path(spark, "exact-copies")
        deduplicator = StreamDeduplicator(spark, f"{work_dir}/inbox", work_dir)
        with low_disk_usage(spark):
            select_identity_and_text(documents).write.parquet(deduplicator.source)
        deduplicator.catch_up()
        text_hashes = spark.read.parquet(deduplicator.source).select(
            _row_locator(), "text_hash"
        )
        decisions = (
            deduplicator.decisions()
            .join(text_hashes, "locator")
            .groupBy(*IDENTITY_COLUMNS)
        )
        return decisions.agg(bool_or("kept").alias("kept")).filter(~col("kept"))

    return exclude_documents(documents, find_duplicates, once=True)


def _normalized_text() -> Column:
    # The pattern skips single spaces, since replacing them would be a no-op.
    return regexp_replace(
        text_or_empty(), r"[\x09-\x0D][ \x09-\x0D]*| [ \x09-\x0D]+", " "
    )


def _row_locator() -> Column:
    file_path = col("_metadata.file_path")
    row_index = col("_metadata.row_index")
    return struct(file_path.alias("file"), row_index.alias("row")).alias("locator")


def _first() -> Column:
    return F.min(struct(isnull("doc_id").alias("unnamed"), "doc_id", "locator")).alias(
        "first"
    )


def _is_first_occurrence() -> Column:
    return col("locator") == col("first.locator")


def _first_per_digest(arrivals: DataFrame) -> DataFrame:
    return arrivals.groupBy("digest").agg(_first(), count("*").alias("group_size"))


def _resolve_hash_collisions(matched: DataFrame, collisions: DataFrame) -> DataFrame:
    """Regroup rows with hash collisions by their full text and recompute group sizes."""
    regrouped = lookup_join(
        collisions, collisions.groupBy("text").agg(_first()), "text", ["locator"]
    )
    unaffected = matched.drop("group_size").join(
        collisions.select("locator"), "locator", "left_anti"
    )
    resolved = store(unaffected.unionByName(regrouped.drop("text")), "text-groups")
    group_sizes = resolved.groupBy("first").agg(count("*").alias("group_size"))
    return lookup_join(resolved, group_sizes, "first", ["locator"])
