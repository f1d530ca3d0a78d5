"""Tests that word hashes distinguish words and are independent of adjacent array values."""

from itertools import product

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from ringback.llm.words import hash_words, split_words


def compute_hashes(words: list[str]) -> list[int]:
    return hash_words(pa.array(words, pa.string())).tolist()


@settings(deadline=None)
@given(st.lists(st.text("aé😀\0", max_size=20)))
def test_hash_is_independent_of_adjacent_words(words):
    assert compute_hashes(words) == [compute_hashes([word])[0] for word in words]
    assert hash_words(pa.array(["before", *words])[1:]).tolist() == compute_hashes(
        words
    )


def test_hash_depends_on_every_byte_and_its_position():
    runs = ["a" * size for size in range(40)]
    byte_variants = {"".join(parts) for parts in product(runs, "b\0", runs)}
    chunk_variants = {
        "".join(chunks) for chunks in product(["aaaaaaaa", "bbbbbbbb"], repeat=12)
    }
    words = [*byte_variants | chunk_variants | {"\0" * size for size in range(30)}]
    assert len(set(compute_hashes(words))) == len(words)


def test_each_hash_half_has_expected_collision_rate():
    # About five collisions are expected among 200,000 random 32-bit values.
    for template in ("{}", "{:>12}", "{0:>8}{0:>8}"):
        hashes = np.array(
            compute_hashes([template.format(n) for n in range(200_000)]), "<u8"
        )
        for half in hashes.view("<u4").reshape(-1, 2).T:
            assert len(half) - len(np.unique(half)) < 20


def test_blank_texts_produce_no_hashes():
    words, counts = split_words(pa.array(["", " \n"]))
    assert (hash_words(words).tolist(), counts.tolist()) == ([], [0, 0])
