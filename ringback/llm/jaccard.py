"""Near-duplicate detection using an exact Jaccard similarity join on word shingles.

Identical texts are deduplicated before the join. ``shingles`` computes set sizes and signatures,
``prefixes`` explains why there are no false negatives, and ``links`` verifies candidate pairs and
computes connected components.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    first,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    struct,
    when,
)

from ringback.llm.corpus import (
    IDENTITY_COLUMNS,
    select_identity_and_text,
    sha256,
    exclude_documents,
)
from ringback.llm.links import CHUNK_SHINGLES, count_links, label_components
from ringback.llm.prefixes import PrefixScheme
from ringback.llm.shingles import build_shingle_sets
from ringback.llm.steps import store, materialize_with_metrics
from ringback.operators.joins import lookup_join

SHINGLE_WORDS = 5
SIMILARITY_THRESHOLD = 0.8


def find_near_duplicates(
    documents: DataFrame,
    width: int = SHINGLE_WORDS,
    threshold: float = SIMILARITY_THRESHOLD,
    with_links: bool = False,
    chunk_shingles: int = CHUNK_SHINGLES,
) -> DataFrame:
    """Link documents whose ``width``-word shingle sets have Jaccard similarity >= ``threshold``.

    Text is tokenized on ASCII whitespace, with A-Z lower-cased. A text shorter than ``width`` words
    forms a single shingle. A text that is null or has no words has an empty set and no links.

    Returns one row per input row, evaluated on its own text: ``doc_id``, ``text_hash``,
    ``n_shingles``, ``component_id`` (the smallest id in the connected component, nulls last) and
    ``kept`` (true for the component's representative, the document with that id). Ties on id are
    broken by text digest, and duplicate rows get identical results.

    Args:
        with_links: Adds ``n_links``, the number of other rows directly linked to each row. Unlike
            component labelling, this is quadratic in the number of distinct texts in a group.
        chunk_shingles: Controls the size of a verification task. Does not affect the result.
    """
    scheme = PrefixScheme(Fraction(threshold).limit_denominator(1_000_000))
    hashed = select_identity_and_text(documents).withColumn(
        "digest", sha256(col("text"))
    )
    texts, metrics = materialize_with_metrics(
        hashed.groupBy("digest")
        .agg(F.min("doc_id"), count("*"), first("text"))
        .toDF("digest", "first_id", "copies", "text")
        .withColumn("node", monotonically_increasing_id()),
        "distinct-texts",
        bytes=F.sum(octet_length("text")),
    )
    shingle_sets = store(
        build_shingle_sets(texts, metrics["bytes"] or 0, width, scheme), "shingle-sets"
    )
    nodes = _with_representatives(
        texts.drop("text"),
        shingle_sets,
        label_components(shingle_sets, scheme, chunk_shingles),
    )
    if with_links:
        nodes = nodes.join(
            _count_links_per_digest(
                texts.drop("text"), shingle_sets, scheme, chunk_shingles
            ),
            "digest",
        )

    is_empty = col("size") == 0
    is_representative = col("doc_id").eqNullSafe(col("first_id")) & col("leads")
    return lookup_join(
        store(hashed.drop("text"), "text-digests"), nodes, "digest", ["doc_id"]
    ).select(
        *IDENTITY_COLUMNS,
        col("size").alias("n_shingles"),
        when(is_empty, col("doc_id")).otherwise(col("first_id")).alias("component_id"),
        (is_empty | is_representative).alias("kept"),
        *(["n_links"] if with_links else []),
    )


def drop_near_duplicates(
    documents: DataFrame,
    width: int = SHINGLE_WORDS,
    threshold: float = SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Keep one document per connected component, preserving all columns.

    Ties between rows with the same id and text are broken arbitrarily.
    """

    def find_duplicates() -> DataFrame:
        return find_near_duplicates(documents, width, threshold).filter(~col("kept"))

    return exclude_documents(documents, find_duplicates, once=True)


def _with_representatives(
    texts: DataFrame, shingle_sets: DataFrame, components: DataFrame
) -> DataFrame:
    """Return each text's ``digest`` and ``size`` with its component's ``first_id``.

    The ``leads`` column flags the component's representative text.
    """
    rank = struct(isnull("first_id").alias("unnamed"), "first_id", "digest").alias(
        "rank"
    )
    nodes = texts.join(shingle_sets.select("node", "size"), "node").join(
        components, "node", "left"
    )
    nodes = nodes.select(
        coalesce("group", "node").alias("group"), "digest", "size", rank
    )
    nodes = store(nodes, "text-groups")
    representatives = nodes.groupBy("group").agg(F.min("rank").alias("keeper"))
    return lookup_join(nodes, representatives, "group", ["digest"]).select(
        "digest",
        "size",
        "keeper.first_id",
        (col("digest") == col("keeper.digest")).alias("leads"),
    )


def _count_links_per_digest(
    texts: DataFrame, shingle_sets: DataFrame, scheme: PrefixScheme, chunk_shingles: int
) -> DataFrame:
    """Compute ``n_links`` per ``digest``, counting a row's exact and near duplicates."""
    shingle_sets = shingle_sets.join(texts, "node")
    exact_links = when(col("size") > 0, col("copies") - 1).otherwise(0)
    link_counts = shingle_sets.join(
        count_links(shingle_sets, scheme, chunk_shingles), "node", "left"
    )
    return link_counts.select(
        "digest", (exact_links + coalesce("links", lit(0))).alias("n_links")
    )
