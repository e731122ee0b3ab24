import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.building import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    collect_sorted_tuples,
    with_clashing_columns,
)
from tidewick.llm.kernels import pieces
from tidewick.llm.kernels.words import chunk_slices
from tidewick.llm.token_counts import build_single_token_index, with_token_count
from tidewick.llm.vocabularies import vocabulary_path


@pytest.fixture(scope="module")
def proof():
    return build_single_token_index(vocabulary_path("piece_bpe_32k.model"))


def test_token_counts_match_sentencepiece_on_edge_cases(spark, proof):
    counts_df = with_token_count(
        with_clashing_columns(documents(spark, EDGE_CASE_ROWS)), proof
    )
    expected = (
        (doc_id, len(proof.model.encode(text or "")), "mine")
        for doc_id, text in EDGE_CASE_ROWS
    )
    assert collect_sorted_tuples(counts_df, "doc_id", "n_tokens", "words") == sort_rows(
        expected
    )


@settings(deadline=None)
@given(st.lists(st.text() | st.text("the ing.\r\n▁0é;{", max_size=60), max_size=20))
def test_token_counts_match_sentencepiece_on_arbitrary_text(proof, texts):
    counts = pieces.count_tokens(pa.array(texts, pa.string()), *proof).to_pylist()
    assert counts == [len(proof.model.encode(text)) for text in texts]


def test_skips_single_token_words_and_encodes_other_words_once(proof, monkeypatch):
    encoded_words = []
    original_lengths_alone = pieces.lengths_alone

    def spy_lengths_alone(model, strings):
        encoded_words.extend(strings.to_pylist())
        return original_lengths_alone(model, strings)

    monkeypatch.setattr(pieces, "lengths_alone", spy_lengths_alone)
    pieces.count_tokens(
        pa.array(["the house of the tidewick, and the tidewick."]), *proof
    )
    assert encoded_words == [" tidewick"]


@given(st.lists(st.none() | st.text(max_size=9)), st.integers(1, 30))
def test_chunks_cover_batch_in_order(texts, max_bytes):
    assert [
        text
        for chunk in chunk_slices(pa.array(texts, pa.string()), max_bytes)
        for text in texts[chunk]
    ] == texts


def test_empty_input_returns_no_rows(spark, proof):
    assert with_token_count(documents(spark, []), proof).collect() == []
