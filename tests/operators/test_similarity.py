"""Tests of the edit-distance join against a brute-force comparison of all pairs."""

import random
from functools import cache
from itertools import combinations, product

import pytest
from pyspark.sql.functions import col, concat, format_string, lit, regexp_replace

from ringback.operators.similarity import fuzzy_join, fuzzy_self_join
from tests.support.frames import make_df, collect_sorted


@cache
def distance(a: str, b: str) -> int:
    if not a or not b:
        return len(a) + len(b)
    substitution_cost = distance(a[1:], b[1:]) + (a[0] != b[0])
    return min(substitution_cost, distance(a[1:], b) + 1, distance(a, b[1:]) + 1)


def make_texts(seed: int) -> list[str]:
    """Generate all short strings over a two-letter alphabet, plus random edits of a longer one."""
    rng = random.Random(seed)
    texts = {
        "".join(letters)
        for length in range(5)
        for letters in product("aé", repeat=length)
    }
    for _ in range(150):
        text = "amani 😀tieno"
        for _ in range(rng.randrange(4)):
            index = rng.randrange(len(text) + 1)
            text = (
                text[:index]
                + rng.choice(["", "a", "x"])
                + text[index + rng.randrange(2) :]
            )
        texts.add(text)
    return sorted(texts)


@pytest.mark.parametrize("crowd", [0, 4, 1000])
@pytest.mark.parametrize("max_edits", [1, 2])
def test_fuzzy_join_finds_all_matches_regardless_of_frequency_threshold(
    spark, max_edits, crowd
):
    probes, references = make_texts(1), make_texts(2)
    matches = fuzzy_join(
        *(
            make_df(spark, "text string", [(text,) for text in side])
            for side in (probes, references)
        ),
        max_edits,
        crowd=crowd,
    )
    all_pairs = ((a, b, distance(a, b)) for a, b in product(probes, references))
    assert collect_sorted(matches) == [
        pair for pair in all_pairs if 0 < pair[2] <= max_edits
    ]


def test_fuzzy_self_join_emits_unique_pairs_within_each_block(spark):
    rows = [(block, text) for block in (3, 4) for text in make_texts(block)]
    pairs = fuzzy_self_join(
        make_df(spark, "block int, text string", rows), 2, ["block"], crowd=4
    )
    assert sorted((block, *sorted(pair)) for block, *pair, _ in pairs.collect()) == [
        (block, a, b)
        for block in (3, 4)
        for a, b in combinations(make_texts(block), 2)
        if distance(a, b) <= 2
    ]


def test_common_prefix_does_not_cause_all_pairs_comparison(spark):
    # Comparing all pairs here would take five billion comparisons. Every digit is written three
    # times, so that no two of these names are within two edits.
    tripled_digits = regexp_replace(format_string("%05d", "id"), "(.)", "$1$1$1")
    names = spark.range(100_000).select(
        concat(lit("X" * 40), tripled_digits).alias("text")
    )
    mistyped = make_df(spark, "text string", [("X" * 39 + "0" * 15,)])
    assert fuzzy_self_join(names.union(mistyped), 1).count() == 1


def test_finds_two_edits_anywhere_in_long_strings_with_common_prefix(spark):
    # Any two suffixes are more than four edits apart, so an edited string matches only its original.
    rng = random.Random(5)
    prefix = "".join(rng.choices("abcdefgh", k=300))
    references = [
        prefix + "".join(rng.choices("0123456789", k=150)) for _ in range(400)
    ]

    def apply_two_edits(text: str) -> str:
        i, j = sorted(rng.sample(range(len(text)), 2))
        return f"{text[:i]}?{text[i + rng.randrange(2) : j]}?{text[j + 1 :]}"

    expected = sorted((apply_two_edits(text), text, 2) for text in references)
    pairs = make_df(spark, "text string, match string, distance int", expected)
    originals = pairs.select(col("match").alias("text"))
    assert collect_sorted(fuzzy_join(pairs.select("text"), originals, 2)) == expected


def test_rejects_max_edits_above_two(spark):
    with pytest.raises(ValueError, match="1 or 2"):
        fuzzy_self_join(make_df(spark, "text string", []), 3)
