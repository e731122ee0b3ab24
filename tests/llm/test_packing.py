from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.building import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_text,
    with_clashing_columns,
)
from tidewick.llm.kernels.sequences import pack_sequences
from tidewick.llm.packing import (
    PackingSettings,
    assign_sequences,
    build_sequences,
    tokenize_into_pieces,
)
from tidewick.llm.vocabularies import vocabulary_path

SMALL_PACKING_SETTINGS = PackingSettings(
    capacity=512, attention_parity=256, pool_sequences=40
)
END, PAD = 2, 7


def unpack_token_ids(content: bytes) -> list[int]:
    return np.frombuffer(content, "<u4").tolist()


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_piece_token_ids_match_reference_tokenizer_on_edge_cases(spark, name):
    tokenizer = Tokenizer.from_file(str(vocabulary_path(name)))
    encoded = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, END])
        for doc_id, text in EDGE_CASE_ROWS
    ]
    expected = (
        (doc_id, start, len(ids), ids[start : start + 512])
        for doc_id, ids in encoded
        for start in range(0, len(ids), 512)
    )
    pieces = tokenize_into_pieces(
        with_clashing_columns(documents(spark, EDGE_CASE_ROWS)),
        vocabulary_path(name),
        END,
        SMALL_PACKING_SETTINGS,
    ).collect()
    assert sort_rows(
        (row.doc_id, row.start, row.doc_tokens, unpack_token_ids(row.ids))
        for row in pieces
    ) == sort_rows(expected)


def test_packs_each_piece_once_with_low_padding(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *((100 + i, generate_text(i, i % 150)) for i in range(300)),
        *[(9, "one row many times")] * 200,
    ]
    pieces_df = tokenize_into_pieces(
        documents(spark, rows),
        vocabulary_path("word_bpe_49k.json"),
        END,
        SMALL_PACKING_SETTINGS,
    )
    assigned_df = assign_sequences(
        with_clashing_columns(pieces_df), SMALL_PACKING_SETTINGS
    ).filter("pool = 'mine'")
    rows_by_offset = assigned_df.orderBy("offset").collect()
    assert sort_rows(
        tuple(row[name] for name in pieces_df.columns) for row in rows_by_offset
    ) == sort_rows(map(tuple, pieces_df.collect()))
    assert len({row.sequence_id >> 32 for row in rows_by_offset if row.doc_id == 9}) > 3

    tokens_by_sequence = defaultdict(list)
    for row in rows_by_offset:
        assert row.offset == len(tokens_by_sequence[row.sequence_id])
        tokens_by_sequence[row.sequence_id] += unpack_token_ids(row.ids)
    assert sum(map(len, tokens_by_sequence.values())) > 0.95 * 512 * len(
        tokens_by_sequence
    )
    padded = {
        key: ids + [PAD] * (512 - len(ids)) * (len(ids).bit_count() > 1)
        for key, ids in tokens_by_sequence.items()
    }
    assert {
        row.sequence_id: unpack_token_ids(row.ids)
        for row in build_sequences(assigned_df, PAD, SMALL_PACKING_SETTINGS).collect()
    } == padded
    assert max(map(len, padded.values())) == 512


@given(st.lists(st.integers(1, 20)))
def test_assigns_each_piece_to_lowest_cost_sequence_with_capacity(lengths):
    lengths.sort(reverse=True)
    expected, pending, num_sequences = {}, list(enumerate(lengths)), 0
    while pending:
        sequences = {
            num_sequences + i: []
            for i in range(-(-sum(length for _, length in pending) // 20))
        }
        for piece_id, length in pending:
            if candidates := [
                seq_id for seq_id in sequences if sum(sequences[seq_id]) + length <= 20
            ]:
                best_id = min(
                    candidates,
                    key=lambda seq_id: (
                        sum(n + n * n for n in sequences[seq_id]),
                        sum(sequences[seq_id]),
                    ),
                )
                expected[piece_id] = best_id, sum(sequences[best_id])
                sequences[best_id].append(length)
        pending, num_sequences = [
            item for item in pending if item[0] not in expected
        ], num_sequences + len(sequences)
    sizes = np.array(lengths, np.int64)
    assert (
        dict(enumerate(zip(*pack_sequences(sizes, sizes + sizes**2, 20)))) == expected
    )


def test_empty_input_returns_no_rows(spark):
    pieces_df = tokenize_into_pieces(
        documents(spark, []), vocabulary_path("word_bpe_49k.json"), END
    )
    assert build_sequences(assign_sequences(pieces_df)).collect() == []
