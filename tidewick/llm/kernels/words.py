"""Zero-copy word splitting and dictionary encoding for text batches, so each distinct word is processed once."""

import ctypes
import platform
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Size limits for the text processed per block and for each task's cache of distinct words.
BLOCK_BYTES = 8 << 20
MAX_KNOWN_BYTES = 32 << 20


class DictionaryEncodedWords(NamedTuple):
    """Text ``i`` consists of the words ``distinct[numbers[bounds[i]:bounds[i + 1]]]``."""

    distinct: pa.Array
    numbers: np.ndarray
    bounds: np.ndarray

    def total_per_text(self, word_values: np.ndarray) -> np.ndarray:
        """Sum ``word_values`` (one integer per distinct word) over the words of each text."""
        return np.diff(lengths_to_offsets(word_values[self.numbers])[self.bounds])

    def gather(self, word_lists: pa.ListArray) -> pa.ListArray:
        """Concatenate ``word_lists`` (one list per distinct word) over the words of each text."""
        lists = word_lists.take(self.numbers)
        return pa.ListArray.from_arrays(lists.offsets.take(self.bounds), lists.values)


class WordIndexCache:
    """Assigns indices to a task's distinct words across blocks. Resets once it reaches ``MAX_KNOWN_BYTES``."""

    def __init__(self) -> None:
        self.words = pa.array([], pa.binary())

    def add(self, words: pa.Array) -> tuple[int, pa.Array, np.ndarray]:
        """Add distinct ``words`` and return the number of retained entries, the new words, and each word's index."""
        n_cached = len(self.words) if self.words.nbytes < MAX_KNOWN_BYTES else 0
        # Build the hash table from the block's words, which are far fewer than the cached words.
        positions = pc.index_in(self.words[:n_cached], words).fill_null(-1).to_numpy()
        indices = np.full(len(words), -1, np.int32)
        indices[positions[positions >= 0]] = np.flatnonzero(positions >= 0)
        new_words = words.filter(indices < 0).cast(pa.binary())
        indices[indices < 0] = n_cached + np.arange(len(new_words))
        self.words = pa.concat_arrays([self.words[:n_cached], new_words])
        return n_cached, new_words, indices


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def ids_as_bytes(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialize the ids between consecutive ``offsets`` as little-endian uint32, the format used in token files."""
    buffers = [
        None,
        pa.py_buffer(4 * offsets.astype(np.int64)),
        pa.py_buffer(ids.astype("<u4", copy=False)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty strings."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def chunk_slices(texts: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Return similarly sized slices covering ``texts``. Each holds at most ``max_bytes``, excluding its last text."""
    _, offsets = to_utf8_buffer(texts)
    chunk_bytes = offsets[-1] // (offsets[-1] // max_bytes + 1) + 1
    starts = np.flatnonzero(np.diff(offsets[:-1] // chunk_bytes, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def release_memory() -> None:
    """Release freed memory to the OS. Workers are reused and would otherwise retain their peak allocation."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def split_texts(
    texts: pa.Array, should_split: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> DictionaryEncodedWords:
    """Split texts between adjacent bytes where ``should_split(before, after)`` is true. Words are returned as bytes."""
    data, text_offsets = to_utf8_buffer(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = should_split(data[:-1], data[1:])
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
    words = pa.Array.from_buffers(
        pa.large_binary(), len(word_offsets) - 1, buffers
    ).dictionary_encode()
    release_memory()
    return DictionaryEncodedWords(
        words.dictionary,
        words.indices.to_numpy(),
        np.searchsorted(word_offsets, text_offsets),
    )


def after_white_space(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Flag split points so that each word keeps its trailing ASCII whitespace."""
    return _is_white_space(before) & ~_is_white_space(after)


def find_unmergeable_byte_pairs(tokens: Iterable[bytes]) -> np.ndarray:
    """Return a 256x256 mask of byte pairs that are never adjacent in ``tokens``. No merge can cross such a pair."""
    unmergeable = np.ones((256, 256), bool)
    for before, after in {pair for token in tokens for pair in zip(token, token[1:])}:
        unmergeable[before, after] = False
    return unmergeable


def _is_white_space(data: np.ndarray) -> np.ndarray:
    return (data == 32) | ((data >= 9) & (data <= 13))
