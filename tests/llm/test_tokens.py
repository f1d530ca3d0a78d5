"""Tests that token IDs match the reference tokenizer and store queries match a Python list."""

import os

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ringback.llm import tokens
from ringback.llm.corpus import select_identity_and_text
from ringback.llm.token_store import TokenStore
from ringback.llm.tokens import Encoder
from ringback.llm.wavelet import WaveletMatrix
from tests.llm.corpora import documents, id_order, make_edge_case_rows, make_passage
from tests.support.sessions import overriding

FRAGMENTS = [*" \n\t× \u0085 \x1caéЖ漢😀1.'", "  ", "'s", " the", "\0", "x" * 22, "|>"]
FRAGMENTS += ["<|endoftext|>", "<|endoftext"]
IDS = st.sampled_from([0, 1, 2, 255, 256, 50_256, 2**20])
TEXTS = st.one_of(
    st.text(), st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join)
)


def encode_texts(encoder, texts):
    ids, lengths = encoder.encode(pa.array(texts, pa.string()))
    return [part.tolist() for part in np.split(ids, np.cumsum(lengths)[:-1])]


@settings(deadline=None, max_examples=500)
@given(texts=st.lists(TEXTS, min_size=1, max_size=4))
def test_per_word_encoding_matches_tokenizer(encoder, plain_ids, texts):
    assert encode_texts(encoder, texts) == list(map(plain_ids, texts))


def test_encoding_handles_hash_slot_collisions(encoder, plain_ids, monkeypatch):
    monkeypatch.setattr(tokens, "_SLOT_BITS", 3)
    for text in (make_passage(1, 3000), make_passage(2, 3000)):
        assert encode_texts(encoder, [text]) == [plain_ids(text)]


def test_chunked_encoding_matches_tokenizer(encoder, plain_ids, monkeypatch):
    monkeypatch.setattr(tokens, "_WORDS_PER_STEP", 10)
    texts = [make_passage(1, 30), "", make_passage(2, 20)]
    assert encode_texts(encoder, texts) == list(map(plain_ids, texts))


def test_other_tokenizer_types_fall_back_to_full_text_encoding(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    text = "Two  Words"
    ids = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert encode_texts(Encoder(spark, path, end_id=9), [text, ""]) == [[*ids, 9], [9]]


@settings(deadline=None)
@given(st.lists(IDS, max_size=9), st.integers(1, 70))
def test_wavelet_matrix_queries_match_list(pattern, repeats):
    values = np.array(pattern * repeats, np.uint32)
    matrix = WaveletMatrix.build(values)
    assert matrix.decode().tolist() == values.tolist()
    assert matrix.access(np.arange(len(values))).tolist() == values.tolist()
    for value in {*pattern, 0, 3, -1, 2**30}:
        positions = [i for i, element in enumerate(values.tolist()) if element == value]
        assert (matrix.count(value), matrix.locate(value).tolist()) == (
            len(positions),
            positions,
        )


@pytest.fixture(scope="module")
def written(spark, encoder, plain_ids, tmp_path_factory):
    """Return a multi-shard token store and its expected (doc_id, token IDs) pairs in order."""
    corpus_df = documents(
        spark,
        [(37 * n % 101, make_passage(n, n)) for n in range(100)]
        + make_edge_case_rows(),
    )
    store_dir = tmp_path_factory.mktemp("tokens") / "store"
    with overriding(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        TokenStore.write(corpus_df, str(store_dir), encoder, shard_bytes=2000)
    assert len(list(store_dir.glob("*.zstd.parquet"))) > 16
    rows = select_identity_and_text(corpus_df).collect()
    rows.sort(key=lambda row: (id_order(row.doc_id), row.text_hash))
    return TokenStore(spark, str(store_dir)), [
        (row.doc_id, plain_ids(row.text)) for row in rows
    ]


def test_documents_round_trip_in_id_order(written):
    store, expected = written
    rows = store.documents().orderBy("start").collect()
    assert [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in rows
    ] == expected
    end_offsets = np.cumsum([len(ids) for _, ids in expected]).tolist()
    assert [
        row.start + row.n_tokens for row in rows
    ] == end_offsets and store.n_tokens == end_offsets[-1]


def test_store_supports_range_count_and_occurrence_queries(written):
    store, expected = written
    postings = [
        (token, doc_id, n) for doc_id, ids in expected for n, token in enumerate(ids)
    ]
    token_ids = [token for token, _, _ in postings]
    assert (
        sorted(store.tokens_between(500, 4000).collect())
        == list(enumerate(token_ids))[500:4000]
    )
    assert store.tokens_between(len(token_ids), len(token_ids) + 5).isEmpty()
    query_ids = [2, token_ids[700], 50_000]
    assert dict(store.count(query_ids).collect()) == {
        token: token_ids.count(token) for token in query_ids
    }
    occurrences = [
        (n, *posting[1:])
        for n, posting in enumerate(postings)
        if posting[0] == token_ids[700]
    ]
    assert sorted(store.occurrences(token_ids[700]).collect()) == occurrences


def test_handles_empty_input(spark, encoder, tmp_path):
    store = TokenStore.write(documents(spark, []), f"{tmp_path}/store", encoder)
    assert store.n_tokens == 0 and store.documents().isEmpty()
