import random

import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from tests.llm.building import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    collect_sorted_tuples,
    with_clashing_columns,
)
from tidewick.llm.byte_bpe import Vocabulary, decode, encode, merge_words
from tidewick.llm.kernels import pre_tokens
from tidewick.llm.kernels.pre_tokens import SPLIT_PATTERN
from tidewick.llm.kernels.words import find_unmergeable_byte_pairs
from tidewick.llm.vocabularies import vocabulary_path

BYTES = [bytes([byte]) for byte in range(256)]


def random_texts(vocabulary: Vocabulary) -> list[str]:
    """Generate random strings of tokens, characters that cause tied or overlapping merges, and unspaced letters."""
    rng = random.Random(0)
    tokens = [piece.decode(errors="ignore") for piece in vocabulary.pieces]
    alphabets = [
        tokens,
        " \n\t's0a.é  \x1f",
        "aab",
        "=-",
        "abcdefghijklmnopqrstuvwxyz",
        "的一是不了",
    ]
    lengths = [*range(1, 60), 128, 129, 400]
    return [
        "".join(rng.choices(alphabet, k=length))
        for alphabet in alphabets
        for length in lengths
    ]


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_encoding_matches_tiktoken_and_round_trips(spark, name):
    vocabulary = Vocabulary.read(vocabulary_path(name))
    reference = tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens={}
    )
    rows = [*EDGE_CASE_ROWS, *enumerate(random_texts(vocabulary), 100)]
    encoded_df = encode(
        with_clashing_columns(documents(spark, rows)), vocabulary
    ).withColumn("back", decode("ids", vocabulary))
    expected = (
        (doc_id, reference.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in rows
    )
    assert collect_sorted_tuples(encoded_df, "doc_id", "ids", "back") == sort_rows(
        expected
    )


def test_merges_lowest_rank_first_and_leftmost_on_ties(spark):
    vocabulary = Vocabulary([*BYTES, b"bc", b"ab", b"aa"])
    words = F.array(*map(F.lit, [b"abc", b"aaa", b"\xff", b"abc" * 50 + b"aaa"]))
    [merged] = (
        spark.range(1).select(merge_words(words, vocabulary).alias("ids")).first()
    )
    assert merged == [[97, 256], [258, 97], [255], [97, 256] * 50 + [258, 97]]


@pytest.mark.parametrize(("allowance", "words_sent"), [(0, 7), (1000, 4)])
def test_word_is_emitted_once_while_cached(monkeypatch, allowance, words_sent):
    monkeypatch.setattr("tidewick.llm.kernels.words.MAX_KNOWN_BYTES", allowance)
    texts = ["a b b", "", "a c b", "a d"]
    batches = [pa.record_batch({"doc_id": [1], "text": [text]}) for text in texts]
    blocks = list(
        pre_tokens.pre_tokenize_batches(batches, find_unmergeable_byte_pairs([]))
    )
    assert sum(len(block["words"][0]) for block in blocks) == words_sent
    encoded = (
        block.set_column(
            0, "words", [[list(word) for word in block["words"][0].as_py()]]
        )
        for block in blocks
    )
    assert [
        bytes(batch["ids"][0].as_py()).decode()
        for batch in pre_tokens.documents_of_blocks(encoded)
    ] == texts


def test_decode_skips_unknown_ids_and_preserves_null(spark):
    ids_df = spark.createDataFrame([([104, -1, 999, 105],), (None,)], "ids ARRAY<INT>")
    assert collect_sorted_tuples(
        ids_df.select(decode("ids", Vocabulary(BYTES)).alias("text")), "text"
    ) == [(None,), (b"hi",)]


def test_encode_handles_empty_input_and_null_text(spark):
    assert encode(documents(spark, []), Vocabulary(BYTES)).collect() == []
    assert encode(documents(spark, [(1, None)]), Vocabulary(BYTES)).collect() == [
        (1, [], b"")
    ]
