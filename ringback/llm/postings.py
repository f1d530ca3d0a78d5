"""A positional inverted index of a corpus, with exact phrase and proximity search.

A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Each task
writes the postings for its own partition of documents, sorted by term. Postings are therefore never
shuffled, and even the most frequent term's posting list is spread across all files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_min,
    bit_count,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    exists,
    explode,
    expr,
    get,
    inline,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from ringback.functions.expressions import bind
from ringback.llm.corpus import (
    IDENTITY_COLUMNS,
    document_key,
    hint_hash_join,
    select_identity_and_text,
)
from ringback.llm.steps import low_disk_usage, store, materialize_with_metrics
from ringback.operators.joins import semi_join, lookup_join, many_to_many_join

_WORD_PATTERN = r"[a-z\x{80}-\x{10FFFF}A-Z0-9]++"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Sentinel appended to every document, so that its position equals the document's word count.
_END_MARKER = ""

_POSTINGS_SCHEMA = "term bigint, doc_id bigint, text_hash bigint, position int"

# Broadcast up to this many terms (eight bytes each) to avoid shuffling the postings.
_BROADCAST_TERMS = 2_000_000


def tokenize_words(text: Column) -> Column:
    """Split text into words, normalized as in the index. Null yields an empty array."""
    return transform(_extract_raw_words(text), _lowercase_ascii)


class PositionalIndex:
    """An index backed by the postings stored at ``path`` and their source documents."""

    def __init__(self, documents: DataFrame, path: str):
        self._documents = select_identity_and_text(documents)
        self._postings = documents.sparkSession.read.schema(_POSTINGS_SCHEMA).parquet(
            path
        )

    @classmethod
    def build(cls, documents: DataFrame, path: str) -> PositionalIndex:
        """Index every word of every row and write to ``path``, which must not already exist."""
        raw_words = array_append(_extract_raw_words(col("text")), _END_MARKER)
        # Rebalance first: postings are many times larger than the text, so a whole file would spill.
        postings = (
            select_identity_and_text(documents)
            .hint("rebalance", *IDENTITY_COLUMNS)
            .select(*IDENTITY_COLUMNS, posexplode(raw_words).alias("position", "word"))
            .select(
                xxhash64(_lowercase_ascii(col("word"))).alias("term"),
                *IDENTITY_COLUMNS,
                "position",
            )
            .sortWithinPartitions("term")
        )
        with low_disk_usage(documents.sparkSession):
            postings.write.parquet(path)
        return cls(documents, path)

    def lengths(self) -> DataFrame:
        """Return the ``document`` key and ``n_words`` of every indexed row."""
        end_markers = self._postings.filter(col("term") == xxhash64(lit(_END_MARKER)))
        return end_markers.select(
            document_key(), col("position").cast("bigint").alias("n_words")
        )

    def search(
        self, phrases: DataFrame, slop: int = 0, max_probe_terms: int = 2
    ) -> DataFrame:
        """Find each distinct ``phrase`` (an array of words). Null and empty phrases never match.

        Returns one row per match, with its ``phrase``, ``document`` and ``start`` position.

        Args:
            slop: Maximum distance of each word from its expected position relative to the
                phrase's rarest word. Use 0 for exact matches.
            max_probe_terms: Number of rarest terms per phrase whose posting lists are intersected.
                The resulting candidates are verified against the document text.
        """
        phrases = store(
            phrases.select("phrase").filter(size("phrase") > 0).distinct(), "phrases"
        )
        plans = store(self._plan(phrases, max_probe_terms), "phrase-plans")
        anchors = store(
            self._intersect(plans.select("probe").distinct(), slop), "phrase-anchors"
        )
        plans = plans.withColumn("probe", xxhash64("probe"))
        candidates = many_to_many_join(anchors, plans, ["probe"], "document", "phrase")
        start = (col("position") - col("lead")).alias("start")
        return self._confirm(candidates.select("document", "phrase", start), slop)

    def _plan(self, phrases: DataFrame, max_probe_terms: int) -> DataFrame:
        """Build a ``probe`` for each phrase: its rarest terms and their offsets from the rarest.

        ``lead`` is the rarest term's index in the phrase. Overlapping phrases often share a probe.
        Phrases containing a word that is not in the corpus are dropped.
        """
        terms = phrases.select("phrase", posexplode("phrase").alias("place", "word"))
        terms = terms.select("phrase", "place", xxhash64("word").alias("term"))
        term_counts = (
            self._postings_of(terms).groupBy("term").agg(count("*").alias("uses"))
        )
        entry = struct(coalesce("uses", lit(0)).alias("uses"), "term", "place")
        rarest_terms = (
            lookup_join(terms, store(term_counts, "term-uses"), "term", ["phrase"])
            .groupBy("phrase")
            .agg(
                F.slice(sort_array(collect_list(entry)), 1, max_probe_terms).alias(
                    "rarest"
                )
            )
            .filter(col("rarest")[0].uses > 0)
            .withColumn("lead", col("rarest")[0].place)
        )
        probe = transform(
            "rarest",
            lambda x: struct(
                x.term.alias("term"), (x.place - col("lead")).alias("shift")
            ),
        )
        return rarest_terms.select("phrase", "lead", probe.alias("probe"))

    def _intersect(self, probes: DataFrame, slop: int) -> DataFrame:
        """Intersect each probe's shifted posting lists, returning positions of its rarest term."""
        probe_terms = probes.select(
            xxhash64("probe").alias("probe"),
            size("probe").alias("lists"),
            posexplode("probe").alias("rank", "member"),
        )
        probe_terms = store(
            probe_terms.select("probe", "lists", "rank", "member.*"), "probe-terms"
        )
        postings = self._postings_of(probe_terms)
        term_slop = when(col("rank") > 0, slop).otherwise(0)
        shifted = col("position") - col("shift")
        return (
            many_to_many_join(postings, probe_terms, ["term"], "text_hash", "probe")
            .withColumn(
                "position", explode(sequence(shifted - term_slop, shifted + term_slop))
            )
            .groupBy("probe", "lists", *IDENTITY_COLUMNS, "position")
            .agg(bit_or(expr("shiftleft(1L, rank)")).alias("seen"))
            .filter(bit_count("seen") >= col("lists"))
            .select("probe", document_key(), "position")
        )

    def _confirm(self, candidates: DataFrame, slop: int) -> DataFrame:
        """Verify candidates against the document text, tokenizing each text only once."""

        def matches_phrase(candidate: Column, words: Column) -> Column:
            def matches_word(word: Column, offset: Column) -> Column:
                expected_position = candidate.start + offset
                positions = sequence(expected_position - slop, expected_position + slop)
                return exists(
                    positions, lambda index: get(words, index).eqNullSafe(word)
                )

            return array_min(transform(candidate.phrase, matches_word))

        by_document = candidates.groupBy("document").agg(
            collect_set(struct("phrase", "start")).alias("candidates")
        )
        matches = bind(
            tokenize_words(col("text")),
            lambda words: F.filter(
                "candidates", lambda candidate: matches_phrase(candidate, words)
            ),
        )
        return (
            self._documents.select(document_key(), "text")
            .join(hint_hash_join(store(by_document, "phrase-candidates")), "document")
            .select("document", inline(matches))
            .distinct()
        )

    def _postings_of(self, terms: DataFrame) -> DataFrame:
        terms, metrics = materialize_with_metrics(
            terms.select("term").distinct(), "terms", terms=count("*")
        )
        if metrics["terms"] <= _BROADCAST_TERMS:
            return self._postings.join(broadcast(terms), "term", "left_semi")
        return semi_join(self._postings, terms, "term", ["text_hash"])


def _extract_raw_words(text: Column) -> Column:
    return regexp_extract_all(coalesce(text, lit("")), lit(_WORD_PATTERN), 0)


def _lowercase_ascii(word: Column) -> Column:
    # ``lower`` is much faster than ``translate``, but would also change non-ASCII letters.
    is_ascii = octet_length(word) == length(word)
    return when(is_ascii, lower(word)).otherwise(
        translate(word, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
    )
