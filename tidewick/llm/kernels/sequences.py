"""Tokenize batches of documents into pieces, and bin-pack a pool of pieces into sequences."""

import heapq
import itertools
import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tidewick.llm.kernels.words import (
    WordIndexCache,
    after_white_space,
    lengths_to_offsets,
    chunk_slices,
    split_texts,
    ids_as_bytes,
    release_memory,
)

BYTES_PER_CALL = 4 << 10

# Rare character used to delimit words that are encoded together in one call.
SEPARATOR = "`"


def tokenize_batches(
    batches: Iterable[pa.RecordBatch],
    tokenizer: Tokenizer,
    by_word: bool,
    eos_id: int,
    capacity: int,
) -> Iterator[pa.RecordBatch]:
    """Tokenize each document, append ``eos_id``, and split it into pieces of at most ``capacity`` tokens.

    With ``by_word``, each distinct word is encoded once and cached.
    """
    word_cache = WordIndexCache()
    cached_ids = pa.array([], pa.list_(pa.uint32()))
    for batch in batches:
        for chunk in chunk_slices(batch["text"]):
            if by_word:
                words = split_texts(batch["text"][chunk], after_white_space)
                n_cached, new_words, cache_indices = word_cache.add(words.distinct)
                cached_ids = pa.concat_arrays(
                    [
                        cached_ids[:n_cached],
                        _encode(tokenizer, new_words, _encode_concatenated),
                    ]
                )
                encoded = words.gather(cached_ids.take(cache_indices))
            else:
                encoded = _encode(tokenizer, batch["text"][chunk], _encode_separately)
            yield _split_into_pieces(batch["doc_id"][chunk], encoded, eos_id, capacity)
            release_memory()


def pack_sequences(
    lengths: np.ndarray, costs: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Assign each piece a sequence and an offset. Pieces must be sorted by descending length.

    Each round allocates the fewest sequences that could hold all pending tokens and assigns each piece to the
    lowest-cost sequence with enough space. Pieces that do not fit are packed into new sequences in the next round.
    """
    sequence_ids, offsets = np.zeros((2, len(lengths)), np.int64)
    pending, n_allocated = (
        list(zip(range(len(lengths)), lengths.tolist(), costs.tolist())),
        0,
    )
    while pending:
        n_new = max(1, math.ceil(sum(length for _, length, _ in pending) / capacity))
        # Sequences stay in the size heap until the current piece is short enough to fit, then move to the cost heap.
        cost_heap = [(0.0, 0, n_allocated + i) for i in range(n_new)]
        size_heap = []
        overflow = []
        for piece_idx, length, cost in pending:
            while size_heap and size_heap[0][0] + length <= capacity:
                size, total_cost, sequence_id = heapq.heappop(size_heap)
                heapq.heappush(cost_heap, (total_cost, size, sequence_id))
            if cost_heap:
                total_cost, size, sequence_id = heapq.heappop(cost_heap)
                sequence_ids[piece_idx], offsets[piece_idx] = sequence_id, size
                heapq.heappush(
                    size_heap, (size + length, total_cost + cost, sequence_id)
                )
            else:
                overflow.append((piece_idx, length, cost))
        pending, n_allocated = overflow, n_allocated + n_new
    return sequence_ids, offsets


def _encode(tokenizer: Tokenizer, texts: pa.Array, encode_fn: Callable) -> pa.ListArray:
    texts = texts.cast(pa.large_string())
    chunks = [texts[chunk] for chunk in chunk_slices(texts, BYTES_PER_CALL)] or [texts]
    ids, lengths = zip(
        *(
            encode_fn(tokenizer, chunk.to_numpy(zero_copy_only=False).tolist())
            for chunk in chunks
        )
    )
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.concatenate(lengths)), np.concatenate(ids)
    )


def _encode_separately(
    tokenizer: Tokenizer, texts: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Encode each text separately, returning the flattened token ids and the token count per text."""
    encodings = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ids = itertools.chain.from_iterable(encoding.ids for encoding in encodings)
    return np.fromiter(ids, np.uint32), np.fromiter(map(len, encodings), np.int64)


def _encode_concatenated(
    tokenizer: Tokenizer, words: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Encode words as one string for speed. Fall back to ``_encode_separately`` if the separator id is ambiguous."""
    ids, _ = _encode_separately(tokenizer, [f" {SEPARATOR} ".join(["", *words, ""])])
    separator_positions = np.flatnonzero(ids == ids[-1:])
    if len(separator_positions) != len(words) + 1 or separator_positions[0] != 0:
        return _encode_separately(tokenizer, words)
    return np.delete(ids, separator_positions), np.diff(separator_positions) - 1


def _split_into_pieces(
    doc_ids: pa.Array, encoded: pa.ListArray, eos_id: int, capacity: int
) -> pa.RecordBatch:
    ends = encoded.offsets.to_numpy()[1:]
    ids = np.insert(encoded.values.to_numpy(), ends, eos_id)
    doc_tokens = np.diff(ends, prepend=0).astype(np.int64) + 1
    piece_counts = -(-doc_tokens // capacity)
    doc_indices = np.repeat(np.arange(len(piece_counts)), piece_counts)
    starts = (
        np.arange(len(doc_indices)) - lengths_to_offsets(piece_counts)[doc_indices]
    ) * capacity
    lengths = np.minimum(doc_tokens[doc_indices] - starts, capacity)
    columns = (
        doc_ids.take(doc_indices),
        starts,
        lengths,
        doc_tokens[doc_indices],
        ids_as_bytes(ids, lengths_to_offsets(lengths)),
    )
    return pa.record_batch(
        list(columns), names=["doc_id", "start", "length", "doc_tokens", "ids"]
    )
