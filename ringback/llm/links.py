"""Connected components of the similarity graph, without enumerating the edges of large groups.

Sets that share a signature form a *bucket*, and sets known to be connected share a *label*. Only
buckets with multiple labels can contain a link that merges components. Large buckets are pruned
iteratively by verifying each set against a single pivot. The remaining candidates are searched
exhaustively in tiles of bounded size. Pruning is an optimization and does not affect the result.
"""

from __future__ import annotations

from functools import partial
from itertools import count
from math import inf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bool_or,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    inline,
    least,
    lit,
    max_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from ringback.llm.batches import map_groups, lengths_to_offsets, concat_ranges
from ringback.llm.corpus import hint_hash_join
from ringback.llm.prefixes import PrefixScheme
from ringback.llm.steps import store, materialize_with_metrics
from ringback.operators.graphs import connected_components
from ringback.operators.joins import lookup_join, skew_join

# A tile holds two chunks of about this many shingles. Each set also adds a fixed overhead.
CHUNK_SHINGLES = 1 << 18
_SET_OVERHEAD = 256

# Keep pruning while postings average more candidates than this and each iteration makes progress.
_FEW_PARTNERS = 256
_PROGRESS_THRESHOLD = 0.9


def label_components(
    sets: DataFrame, scheme: PrefixScheme, chunk_shingles: int = CHUNK_SHINGLES
) -> DataFrame:
    """Assign each ``node`` with signatures a ``group`` that identifies its connected component."""
    sets = sets.filter(F.size("signatures") > 0)
    labels = sets.select("node", col("node").alias("label"))
    postings = _postings(sets)
    previous_pair_count = inf
    for iteration in count():
        # Try the most central set first, as it is the likeliest match. Then vary the pivot by hash.
        priority = xxhash64(lit(iteration), "node") if iteration else col("centrality")
        candidates, metrics = materialize_with_metrics(
            _find_multi_label_postings(postings, priority),
            "contested-postings",
            postings=F.count("*"),
            pairs=F.sum(when(col("outside"), col("members").cast("double"))),
        )
        if not metrics["postings"]:
            return labels.select("node", col("label").alias("group"))
        has_few_pairs = metrics["pairs"] <= _FEW_PARTNERS * metrics["postings"]
        if iteration and (
            has_few_pairs
            or metrics["pairs"] > _PROGRESS_THRESHOLD * previous_pair_count
        ):
            break
        previous_pair_count = metrics["pairs"]
        labels = store(
            _relabel(labels, _match_to_pivots(candidates, sets, scheme)), "labels"
        )
        postings = candidates.select("node", "size", "signature", "short").join(
            labels, "node"
        )
        postings = store(postings, "labelled-postings")

    tiles = _group_into_tiles(candidates, sets, chunk_shingles)
    edges = store(
        map_groups(tiles, partial(_find_tile_links, scheme), "a bigint, b bigint"),
        "links",
    )
    vertices = edges.select(explode(array("a", "b")).alias("node")).distinct()
    merges = (
        connected_components(vertices, edges)
        .select("node", "component")
        .toDF("label", "into")
    )
    return _relabel(labels, merges).select("node", col("label").alias("group"))


def count_links(
    sets: DataFrame, scheme: PrefixScheme, chunk_shingles: int = CHUNK_SHINGLES
) -> DataFrame:
    """For each linked ``node``, sum the ``copies`` of all similar sets as ``links``.

    Pairs are aggregated within each tile, but every candidate is verified. Unlike
    ``label_components``, this takes time quadratic in the size of a group.
    """
    sets = sets.filter(F.size("signatures") > 0)
    candidates = store(
        _find_multi_label_postings(_postings(sets), col("centrality")),
        "contested-postings",
    )
    tiles = _group_into_tiles(candidates, sets, chunk_shingles)
    counts = map_groups(
        tiles, partial(_count_tile_links, scheme), "node bigint, links bigint"
    )
    return counts.groupBy("node").agg(F.sum("links").alias("links"))


def _postings(sets: DataFrame) -> DataFrame:
    """Return one row per set and signature, using the node id as the initial label."""
    postings = sets.select("node", "size", "centrality", inline("signatures"))
    return postings.withColumn("label", col("node"))


def _find_multi_label_postings(postings: DataFrame, priority: Column) -> DataFrame:
    """Return postings in multi-label buckets, flagging those ``outside`` the most common label.

    A bucket's ``pivot`` is the highest-priority set with that label.
    """
    label_stats = postings.groupBy("signature", "label").agg(
        F.count("*").alias("followers"),
        bool_or("short").alias("short"),
        F.max(priority).alias("priority"),
        max_by("node", priority).alias("node"),
    )
    buckets = (
        label_stats.groupBy("signature")
        .agg(
            F.max(struct("followers", "priority", "node", "label")).alias("pivot"),
            F.sum("followers").alias("members"),
            (bool_or("short") & (F.count("*") > 1)).alias("contested"),
        )
        .filter("contested")
        .drop("contested")
    )
    candidates = skew_join(
        postings, store(buckets, "buckets"), ["signature"], spread_by=["node"]
    )
    return candidates.withColumn("outside", col("label") != col("pivot.label"))


def _match_to_pivots(
    candidates: DataFrame, sets: DataFrame, scheme: PrefixScheme
) -> DataFrame:
    """Verify each set against its best pivot and return the merges as (``label``, ``into``)."""
    best_pivots = candidates.groupBy("node", "label").agg(F.max("pivot").alias("pivot"))
    best_pivots = best_pivots.filter(col("label") != col("pivot.label"))
    best_pivots = store(best_pivots.withColumn("partner", col("pivot.node")), "pivots")
    node_sets = sets.select("node", "size", "shingles")
    pivot_sets = node_sets.toDF("partner", "partner_size", "partner_shingles")
    pivot_sets = pivot_sets.join(
        hint_hash_join(best_pivots.select("partner").distinct()), "partner", "semi"
    )
    pairs = skew_join(
        node_sets.join(hint_hash_join(best_pivots), "node"),
        pivot_sets,
        ["partner"],
        "inner",
        ["node"],
        best_pivots,
    )
    overlap = F.size(array_intersect("shingles", "partner_shingles")).cast("bigint")
    similar_pairs = pairs.filter(
        scheme.is_similar(overlap, col("size"), col("partner_size"))
    )
    return similar_pairs.groupBy("label").agg(F.max("pivot")["label"].alias("into"))


def _relabel(labels: DataFrame, merges: DataFrame) -> DataFrame:
    merged = lookup_join(labels, store(merges, "merges"), "label", ["node"])
    return merged.select("node", coalesce("into", "label").alias("label"))


def _group_into_tiles(
    candidates: DataFrame, sets: DataFrame, chunk_shingles: int
) -> GroupedData:
    """Group sets into tiles of bounded size that cover every unresolved candidate pair.

    Each tile is keyed by a pair of chunks. A set is sent to a tile only if it shares a bucket with
    a set in the other chunk, and at least one of them is outside that bucket's most common label.
    """
    chunked = candidates.select("node", "label", "signature", "outside")
    chunked = store(
        chunked.join(_assign_chunks(candidates, chunk_shingles), "node"),
        "chunked-postings",
    )
    flags_to_match = when(bool_or("outside"), lit([True, False])).otherwise(lit([True]))
    target_chunks = (
        chunked.groupBy("signature", col("chunk").alias("host"))
        .agg(flags_to_match.alias("invited"))
        .select("signature", "host", explode("invited").alias("outside"))
    )
    tile_id = xxhash64(least("chunk", "host"), greatest("chunk", "host"))
    assignments = skew_join(
        chunked, target_chunks, ["signature", "outside"], spread_by=["node"]
    )
    is_diagonal = (col("chunk") == col("host")).alias("diagonal")
    assignments = assignments.select(
        "node", "label", "chunk", is_diagonal, tile_id.alias("tile")
    ).distinct()
    return sets.join(hint_hash_join(assignments), "node").groupBy("tile")


def _assign_chunks(candidates: DataFrame, chunk_shingles: int) -> DataFrame:
    """Hash sets into chunks, co-locating by best pivot since such sets tend to share buckets."""
    node_groups = candidates.groupBy("node", "label", "size").agg(
        F.max("pivot")["label"].alias("best")
    )
    group_key = xxhash64("best", col("best") == col("label"))
    node_groups = store(
        node_groups.select("node", "size", group_key.alias("home")), "homes"
    )
    num_chunks = ceil(F.sum(col("size") + _SET_OVERHEAD) / chunk_shingles).alias(
        "parts"
    )
    with_counts = lookup_join(
        node_groups,
        node_groups.groupBy("home").agg(num_chunks).filter("parts > 1"),
        "home",
        ["node"],
    )
    chunk_id = xxhash64("home", pmod(xxhash64("node"), col("parts")))
    return with_counts.select("node", chunk_id.alias("chunk"))


def _find_tile_links(scheme: PrefixScheme, rows: pa.Table) -> pa.Table:
    """Return a spanning forest over the tile's labels, skipping sets that are already connected."""
    tile = _Tile(scheme, rows)
    labels = rows["label"].to_numpy()
    components, links = labels.copy(), []
    for index, size in enumerate(tile.sizes):
        for neighbor in tile.partners(
            index, (components != components[index]) & (tile.sizes >= size)
        ):
            if components[neighbor] != components[index]:
                links.append((labels[index], labels[neighbor]))
                components[components == components[neighbor]] = components[index]
    return pa.table(dict(zip("ab", np.array(links, np.int64).reshape(-1, 2).T)))


def _count_tile_links(scheme: PrefixScheme, rows: pa.Table) -> pa.Table:
    """Count each similar pair once: from its smaller set, in the tile keyed by its two chunks."""
    rows = rows.sort_by("size")
    tile = _Tile(scheme, rows)
    chunks = rows["chunk"].to_numpy()
    copies = rows["copies"].to_numpy()
    is_diagonal = rows["diagonal"][0].as_py()
    indices = np.arange(len(rows))
    link_counts = np.zeros(len(rows), np.int64)
    for index, chunk in enumerate(chunks):
        neighbors = tile.partners(
            index, (indices > index) & (is_diagonal | (chunks != chunk))
        )
        link_counts[index] += copies[neighbors].sum()
        link_counts[neighbors] += copies[index]
    return pa.table({"node": rows["node"], "links": link_counts})


class _Tile:
    """In-memory representation of one tile's sets for similarity search."""

    def __init__(self, scheme: PrefixScheme, rows: pa.Table):
        shingles, signatures = (
            rows[name].combine_chunks() for name in ("shingles", "signatures")
        )
        signature_values, is_short = signatures.flatten().flatten()
        self.sizes = rows["size"].to_numpy()
        self._is_similar = scheme.is_similar
        self._tokens = _RaggedArray(shingles.flatten(), pc.list_value_length(shingles))
        self._buckets = _RaggedArray(signature_values, pc.list_value_length(signatures))
        self._is_short = is_short.to_numpy(zero_copy_only=False)

    def partners(self, index: int, eligible: np.ndarray) -> np.ndarray:
        """Find eligible sets similar to set ``index``. Eligible sets must be at least as large."""
        tokens = self._tokens
        buckets = self._buckets
        size = self.sizes[index]
        short_prefix = buckets.values[buckets.span(index)][
            self._is_short[buckets.span(index)]
        ]
        candidates = np.flatnonzero(eligible & self._is_similar(size, size, self.sizes))
        candidates = candidates[buckets.overlaps(short_prefix, candidates) > 0]
        overlaps = tokens.overlaps(tokens.values[tokens.span(index)], candidates)
        return candidates[self._is_similar(overlaps, size, self.sizes[candidates])]


class _RaggedArray:
    """One non-empty list of dictionary-encoded values for each set in a tile."""

    def __init__(self, values: pa.Array, lengths: pa.Array):
        encoded = values.dictionary_encode()
        self.values = encoded.indices.to_numpy()
        self._lengths = lengths.to_numpy()
        self._offsets = lengths_to_offsets(self._lengths)
        self._marks = np.zeros(len(encoded.dictionary), bool)

    def span(self, index: int) -> slice:
        return slice(*self._offsets[index : index + 2])

    def overlaps(self, values: np.ndarray, indices: np.ndarray) -> np.ndarray:
        """Return the size of the intersection of ``values`` with each set in ``indices``."""
        if not len(indices):
            return np.zeros(0, np.int64)
        lengths = self._lengths[indices]
        self._marks[values] = True
        is_match = self._marks[
            self.values[concat_ranges(self._offsets[indices], lengths)]
        ]
        self._marks[values] = False
        return np.add.reduceat(
            is_match, lengths_to_offsets(lengths)[:-1], dtype=np.int64
        )
