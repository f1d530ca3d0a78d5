"""An exact edit-distance join that avoids all-pairs comparison within a block.

Each string is split into three segments. One or two edits leave at least one segment unchanged,
at a known offset in the other string, so only strings that share such a segment are candidates.
Some segments are very frequent, such as a common first name. The edits must then lie in the
remainder, which is split recursively until few strings share the same signature (a hash of all
the segments matched so far).
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    greatest,
    inline,
    left,
    length,
    levenshtein,
    lit,
    overlay,
    right,
    struct,
    substr,
    xxhash64,
)

from ringback.operators.columns import union_by_name
from ringback.operators.joins import skew_join
from ringback.sources.scratch import materialize_all, materialize_with_count

# Above this many strings per signature, comparing them all with each probe is too expensive.
MAX_BLOCK_SIZE = 256


def fuzzy_join(
    probes: DataFrame,
    reference: DataFrame,
    max_edits: int,
    block_keys: Sequence[str] = (),
    crowd: int = MAX_BLOCK_SIZE,
) -> DataFrame:
    """Join each probe to the reference strings in its block that are 1 to ``max_edits`` edits away.

    Both inputs must hold distinct rows of ``block_keys`` and ``text``. The result has the
    blocking keys, the probe's ``text``, the reference ``match`` and their Levenshtein ``distance``.
    ``crowd`` is the frequency above which a signature is refined; it does not affect the result.
    """
    length_diffs = range(-max_edits, max_edits + 1)
    return _filter_by_edit_distance(
        _generate_candidates(
            probes, reference, max_edits, block_keys, crowd, length_diffs
        ),
        max_edits,
        block_keys,
    )


def fuzzy_self_join(
    df: DataFrame,
    max_edits: int,
    block_keys: Sequence[str] = (),
    crowd: int = MAX_BLOCK_SIZE,
) -> DataFrame:
    """Self-join ``df`` as in :func:`fuzzy_join`, returning each pair once."""
    candidates = _generate_candidates(
        df, df, max_edits, block_keys, crowd, range(max_edits + 1)
    )
    text_key, match_key = (
        struct(length(name), col(name)) for name in ("text", "match")
    )
    return _filter_by_edit_distance(
        candidates.filter(text_key > match_key), max_edits, block_keys
    )


def _generate_candidates(
    probes: DataFrame,
    reference: DataFrame,
    max_edits: int,
    block_keys: Sequence[str],
    crowd: int,
    length_diffs: Sequence[int],
) -> DataFrame:
    """Return a superset of the matches in which the probe is longer by one of ``length_diffs``."""
    if max_edits not in (1, 2):
        raise ValueError("max_edits must be 1 or 2")
    probes = _init_signatures(probes, block_keys, length_diffs)
    reference = _init_signatures(reference, block_keys, [0])
    candidates = []
    while True:
        sides = _extend_signatures(
            probes, max_edits, shifts=(-1, 0, 1)
        ), _extend_signatures(reference, max_edits, shifts=(0,))
        # Remainders of at most max_edits characters all match each other, so need no refining.
        signature_counts = (
            sides[1].filter(length("_rest") > max_edits).groupBy("_signature").count()
        )
        hot_signatures, hot_count = materialize_with_count(
            signature_counts.filter(col("count") > crowd), "crowds"
        )
        if not hot_count:
            return union_by_name([*candidates, _join_on_signature(*sides, block_keys)])

        cold_sides, hot_sides = (
            [
                skew_join(side, hot_signatures, ["_signature"], how, ["text"])
                for side in sides
            ]
            for how in ("left_anti", "left_semi")
        )
        candidates.append(_join_on_signature(*cold_sides, block_keys))
        probes, reference = materialize_all(
            probes=hot_sides[0].distinct(), known=hot_sides[1]
        )


def _init_signatures(
    df: DataFrame, block_keys: Sequence[str], length_diffs: Sequence[int]
) -> DataFrame:
    """Initialize ``_signature`` and ``_rest``, with one row per string and length difference."""
    return df.select(
        *block_keys,
        "text",
        xxhash64(lit(0), *block_keys).alias("_signature"),
        col("text").alias("_rest"),
        explode(lit(list(length_diffs))).alias("_growth"),
    )


def _extend_signatures(
    df: DataFrame, max_edits: int, shifts: Sequence[int]
) -> DataFrame:
    """Emit a row per choice of edited ``_rest`` segments, hashing the others into ``_signature``.

    If only the middle segment is unchanged, the preceding edit may offset it by one of ``shifts``.
    """
    edit_patterns = ", ".join(
        str((edited[0], edited[-1], shift))
        for edited in combinations(range(3), max_edits)
        for shift in (shifts if edited == (0, 2) else [0])
    )
    pattern_cols = ("_first", "_last", "_shift")
    first, last, shift = map(col, pattern_cols)
    remainder = col("_rest")
    length_diff = col("_growth")
    reference_length = col("_known_length")
    expanded = (
        df.withColumn("_known_length", length(remainder) - length_diff)
        .select("*", inline(expr(f"array({edit_patterns})")).alias(*pattern_cols))
        .filter((last - first < 2) | (F.abs(length_diff - shift) <= 1))
    )

    def get_offset(segment: Column) -> Column:
        return (reference_length * segment / 3).cast("int")

    middle_span = get_offset(first + 1) + shift + 1, greatest(
        get_offset(last) - get_offset(first + 1), lit(0)
    )
    prefix = left(remainder, get_offset(first))
    suffix = right(remainder, reference_length - get_offset(last + 1))
    unchanged = prefix, substr(remainder, *middle_span), suffix
    prefix_and_edited = overlay(
        left(remainder, get_offset(last + 1) + length_diff), lit(""), *middle_span
    )
    return expanded.withColumns(
        {
            "_signature": xxhash64(
                "_signature", reference_length, first, last, *unchanged
            ),
            "_rest": substr(prefix_and_edited, get_offset(first) + 1),
        }
    ).select(*df.columns)


def _join_on_signature(
    probes: DataFrame, reference: DataFrame, block_keys: Sequence[str]
) -> DataFrame:
    # The optimizer's size estimate ignores signature fan-out, so hint a merge join to avoid a broadcast.
    matches = reference.withColumnRenamed("text", "match").hint("merge")
    return probes.join(matches, ["_signature", *block_keys]).select(
        *block_keys, "text", "match"
    )


def _filter_by_edit_distance(
    candidates: DataFrame, max_edits: int, block_keys: Sequence[str]
) -> DataFrame:
    distance = levenshtein("text", "match", max_edits)
    scored = candidates.select(*block_keys, "text", "match", distance.alias("distance"))
    return scored.filter(col("distance") > 0).distinct()
