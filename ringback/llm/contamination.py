"""Benchmark contamination detection for training documents, using a positional index."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
)

from ringback.functions.expressions import bind
from ringback.llm.corpus import exclude_documents
from ringback.llm.postings import PositionalIndex, tokenize_words
from ringback.llm.steps import store
from ringback.operators.joins import many_to_many_join
from ringback.sources.scratch import scratch_path

WINDOW_WORDS = 13
MIN_OVERLAP_RATIO = Fraction(1, 20)


def item_windows(benchmark: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """Return distinct ``item_id`` and ``phrase`` pairs for every ``width``-word window of ``text``.

    A shorter item produces a single phrase, and an item with no words produces no rows.
    """

    def build_windows(words: Column) -> Column:
        starts = sequence(lit(1), greatest(size(words) - width + 1, lit(1)))
        return transform(starts, lambda start: F.slice(words, start, width))

    phrase = explode(bind(tokenize_words(col("text")), build_windows)).alias("phrase")
    return benchmark.select("item_id", phrase).filter(size("phrase") > 0).distinct()


def measure_contamination(
    index: PositionalIndex,
    benchmark: DataFrame,
    width: int = WINDOW_WORDS,
    min_overlap: Fraction = MIN_OVERLAP_RATIO,
) -> DataFrame:
    """Measure the benchmark overlap of each indexed row's text, including duplicate rows.

    Returns one row per indexed row with ``doc_id``, ``text_hash``, ``n_words`` and:

    - ``n_hit``: The number of words covered by at least one matching window.
    - ``item_ids``: The sorted, distinct ids of the matching benchmark items. Items with a null id
      count toward ``n_hit`` but are not listed.
    - ``contaminated``: Whether ``n_hit`` is positive and at least ``min_overlap * n_words``.
    """
    windows = store(item_windows(benchmark, width), "item-windows")
    matches = store(index.search(windows), "window-matches")
    span = struct("start", (col("start") + size("phrase")).alias("end"))
    hits = matches.groupBy("document").agg(
        _count_covered_positions(collect_set(span)).alias("n_hit")
    )
    matched_phrases = matches.select("document", "phrase").distinct()
    matched_items = (
        many_to_many_join(matched_phrases, windows, ["phrase"], "document", "item_id")
        .groupBy("document")
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
    )
    overlaps = store(hits.join(matched_items, "document"), "benchmark-hits")

    n_hit = coalesce("n_hit", lit(0)).cast("bigint")
    meets_threshold = (
        n_hit * min_overlap.denominator >= col("n_words") * min_overlap.numerator
    )
    return (
        index.lengths()
        .join(overlaps, "document", "left")
        .select(
            "document.*",
            "n_words",
            n_hit.alias("n_hit"),
            coalesce("item_ids", array()).alias("item_ids"),
            ((n_hit > 0) & meets_threshold).alias("contaminated"),
        )
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    width: int = WINDOW_WORDS,
    min_overlap: Fraction = MIN_OVERLAP_RATIO,
) -> DataFrame:
    """Drop the rows flagged by ``measure_contamination``, preserving all columns."""

    def find_contaminated() -> DataFrame:
        index = PositionalIndex.build(
            documents, scratch_path(documents.sparkSession, "postings")
        )
        return measure_contamination(index, benchmark, width, min_overlap).filter(
            "contaminated"
        )

    return exclude_documents(documents, find_contaminated)


def _count_covered_positions(spans: Column) -> Column:
    """Count the positions covered by at least one span."""

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = greatest(acc.reached, span.end)
        newly_covered = max_end - greatest(acc.reached, span.start)
        return struct(
            (acc.total + newly_covered).alias("total"), max_end.alias("reached")
        )

    initial_value = struct(lit(0).alias("total"), lit(0).alias("reached"))
    return aggregate(sort_array(spans), initial_value, merge_span).total
