"""Convert a partition of documents into dictionary-encoded blocks of pre-tokens, and reassemble the documents."""

import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex

from tidewick.llm.kernels.words import (
    WordIndexCache,
    DictionaryEncodedWords,
    lengths_to_offsets,
    chunk_slices,
    split_texts,
    ids_as_bytes,
    release_memory,
)

# Byte-level BPE pre-tokenization pattern: contractions, letters, digits, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

LONG_WORD_BYTES = 128
BYTES_PER_SEARCH = 256 << 10
DOCUMENTS_PER_BATCH = 500


def pre_tokenize_batches(
    batches: Iterable[pa.RecordBatch], unmergeable: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield one row per document block, with word indices in ``numbers`` and new ``words`` indexed from ``first``."""
    word_cache = WordIndexCache()
    for batch in batches:
        for chunk in chunk_slices(batch["text"]):
            block = _block(batch[chunk], word_cache, unmergeable)
            release_memory()
            yield block


def documents_of_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each document's ``ids`` and ``id_bytes``. Blocks must be in order, with ``words`` encoded as token ids."""
    cached_ids = pa.array([], pa.list_(pa.int32()))
    for block in itertools.chain.from_iterable(
        batch.to_struct_array() for batch in batches
    ):
        cached_ids = pa.concat_arrays(
            [
                cached_ids[: block["first"].as_py()],
                block["words"].values.cast(cached_ids.type),
            ]
        )
        indices = np.frombuffer(block["numbers"].as_buffer(), np.int32)
        block_offsets = block["bounds"].values.to_numpy()
        for start in range(0, len(block_offsets) - 1, DOCUMENTS_PER_BATCH):
            offsets = block_offsets[start : start + DOCUMENTS_PER_BATCH + 1]
            ids = DictionaryEncodedWords(
                cached_ids, indices[offsets[0] : offsets[-1]], offsets - offsets[0]
            ).gather(cached_ids)
            doc_ids = block["doc_ids"].values[start : start + DOCUMENTS_PER_BATCH]
            id_bytes = ids_as_bytes(ids.values.to_numpy(), ids.offsets.to_numpy())
            yield pa.record_batch({"doc_id": doc_ids, "ids": ids, "id_bytes": id_bytes})
        release_memory()


def _block(
    docs: pa.RecordBatch, word_cache: WordIndexCache, unmergeable: np.ndarray
) -> pa.RecordBatch:
    fragments = split_texts(docs["text"], _is_fragment_boundary)
    counts, matches = _split_fragments(fragments.distinct, unmergeable)
    words = matches.dictionary_encode()
    n_cached, new_words, cache_indices = word_cache.add(words.dictionary)
    indices = fragments.gather(
        pa.ListArray.from_arrays(
            lengths_to_offsets(counts), cache_indices[words.indices.to_numpy()]
        )
    )
    list_values = {
        "words": new_words,
        "doc_ids": docs["doc_id"],
        "bounds": indices.offsets,
    }
    columns = {
        name: pa.ListArray.from_arrays([0, len(values)], values)
        for name, values in list_values.items()
    }
    return pa.record_batch(
        columns
        | {"numbers": [indices.values.to_numpy().tobytes()], "first": [n_cached]}
    )


def _is_fragment_boundary(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Flag positions that no regex match crosses or looks past, so the pattern only has to scan distinct fragments."""
    return (before > 32) & (before < 127) & (after == 32)


def _split_fragments(
    fragments: pa.Array, unmergeable: np.ndarray
) -> tuple[list[int], pa.Array]:
    """Return per-fragment word counts and the flattened words. Long fragments also split at unmergeable byte pairs."""
    find_words = regex.compile(SPLIT_PATTERN).findall

    def split_word(word: bytes) -> Iterator[bytes]:
        data = np.frombuffer(word, np.uint8)
        split_points = np.flatnonzero(unmergeable[data[:-1], data[1:]]) + 1
        return (
            word[start:end]
            for start, end in itertools.pairwise([0, *split_points, len(word)])
        )

    def split_fragment(text: str) -> list[str] | list[bytes]:
        if len(text) <= LONG_WORD_BYTES:
            return find_words(text)
        return [part for word in find_words(text) for part in split_word(word.encode())]

    counts, words = [], [pa.array([], pa.binary())]
    for chunk in chunk_slices(fragments, BYTES_PER_SEARCH):
        matches = [
            split_fragment(text)
            for text in fragments[chunk]
            .cast(pa.large_string())
            .to_numpy(zero_copy_only=False)
        ]
        counts += map(len, matches)
        words.append(
            pa.array(list(itertools.chain.from_iterable(matches)), pa.binary())
        )
    return counts, pa.concat_arrays(words)
