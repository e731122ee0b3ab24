"""Count SentencePiece tokens in a batch of texts, encoding only pre-tokens not known to be a single token."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from tidewick.llm.kernels.words import chunk_slices, split_texts

# Private-use character. Wrapping a string in it prevents an added leading space and merges with adjacent text.
SEPARATOR = "\ue000"

# SentencePiece's whitespace marker. Converted back to a one-byte space so that byte-level splitting can identify it.
SPACE_MARK = "▁"

STRINGS_PER_CALL = 20_000


def lengths_alone(model: SentencePieceProcessor, strings: pa.Array) -> np.ndarray:
    """Return the token count of each normalized string when encoded in isolation."""
    separator_overhead = len(model.encode(2 * SEPARATOR))
    lengths = []
    for start in range(0, len(strings), STRINGS_PER_CALL):
        escaped = pc.replace_substring(
            strings[start : start + STRINGS_PER_CALL], " ", SPACE_MARK
        )
        wrapped = [f"{SEPARATOR}{string}{SEPARATOR}" for string in escaped.to_pylist()]
        lengths += map(len, model.encode(wrapped, num_threads=1))
    return np.array(lengths, np.int32) - separator_overhead


def count_tokens(
    texts: pa.Array,
    model: SentencePieceProcessor,
    single_tokens: pa.Array,
    unmergeable: np.ndarray,
) -> pa.Array:
    """Count tokens per text, splitting at ``unmergeable`` byte pairs and encoding all but the ``single_tokens``."""
    counts = np.zeros(len(texts), np.int64)
    for chunk in chunk_slices(texts):
        normalized = (
            model.normalize(text.as_py() or "").replace(SPACE_MARK, " ")
            for text in texts[chunk]
        )
        pre_tokens = split_texts(
            pa.array(normalized, pa.large_string()),
            lambda before, after: unmergeable[before, after],
        )
        distinct = pre_tokens.distinct.cast(pa.string())
        needs_encoding = ~pc.is_in(distinct, single_tokens).to_numpy(
            zero_copy_only=False
        )
        lengths = np.ones(len(distinct), np.int32)
        lengths[needs_encoding] = lengths_alone(model, distinct.filter(needs_encoding))
        counts[chunk] = pre_tokens.total_per_text(lengths)
    return pa.array(counts)
