"""Exact token counts for a SentencePiece BPE model, without tokenizing most of the text.

Two lookups are precomputed from the vocabulary: the byte pairs that no merge can span, which split a text into
independent pre-tokens, and the vocabulary strings that encode to a single token in isolation. Pre-tokens matching those
strings count as 1, and BPE merges run only on the remaining distinct pre-tokens.
"""

from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tidewick.llm.batches import limit_arrow_batches
from tidewick.llm.kernels.pieces import (
    SEPARATOR,
    SPACE_MARK,
    count_tokens,
    lengths_alone,
)
from tidewick.llm.kernels.words import find_unmergeable_byte_pairs

UTF8_CONTINUATION_BYTES = slice(0x80, 0xC0)


class SingleTokenIndex(NamedTuple):
    """A model, its single-token strings (``whole``), and a mask of byte pairs that are safe to split (``apart``)."""

    model: SentencePieceProcessor
    whole: pa.Array
    apart: np.ndarray


def build_single_token_index(model_path: Path | str) -> SingleTokenIndex:
    """Build the index by encoding each vocabulary string in isolation, since merges may not reach every entry."""
    model = SentencePieceProcessor(model_file=str(model_path))
    token_ids = range(model.vocab_size())
    regular_ids = (
        i
        for i in token_ids
        if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))
    )
    pieces = [model.id_to_piece(i).replace(SPACE_MARK, " ") for i in regular_ids]
    if not any(map(model.is_byte, token_ids)) or any(
        SEPARATOR in piece and piece != SEPARATOR for piece in pieces
    ):
        raise ValueError(
            f"{model_path} must have byte fallback, and must not merge U+{ord(SEPARATOR):X} with anything"
        )
    can_split = find_unmergeable_byte_pairs(piece.encode() for piece in pieces)
    can_split[:, UTF8_CONTINUATION_BYTES] = False
    vocabulary = pa.array(pieces)
    return SingleTokenIndex(
        model, vocabulary.filter(lengths_alone(model, vocabulary) == 1), can_split
    )


def with_token_count(docs: DataFrame, token_index: SingleTokenIndex) -> DataFrame:
    """Add ``n_tokens``, the model's token count for the full ``text``, excluding BOS and EOS tokens.

    Null and empty texts have 0 tokens, and special-token strings are treated as plain text. Each row is counted
    independently, including duplicates, and no shuffle is needed.
    """
    limit_arrow_batches(docs.sparkSession)
    # The broadcast size depends on the vocabulary, not the corpus.
    broadcast_index = docs.sparkSession.sparkContext.broadcast(tuple(token_index))

    @F.arrow_udf("long")
    def token_count_udf(texts: pa.Array) -> pa.Array:
        return count_tokens(texts, *broadcast_index.value)

    return docs.withColumn("n_tokens", token_count_udf("text"))
