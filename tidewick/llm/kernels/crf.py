"""Linear-chain conditional random field (CRF) that labels each word in a batch of texts with a language.

All weights are stored in one matrix with a column per label. The first rows hold the transition weights from each
label, the next rows hold the lexicon membership features, and the rest hold hashed affix and n-gram features.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tidewick.llm.kernels.words import (
    DictionaryEncodedWords,
    after_white_space,
    lengths_to_offsets,
    chunk_slices,
    split_texts,
    release_memory,
    to_utf8_buffer,
)

NON_LETTER_PATTERN = r"[^\p{L}\p{M}]+"
MAX_NGRAM_LENGTH = 4
HASH_BITS = 17
# Odd multipliers for hashing up to four bytes as an n-gram, a prefix or a suffix.
GRAM_HASH = 0x9E3779B1
PREFIX_HASH = 0x85EBCA6B
SUFFIX_HASH = 0xC2B2AE35

# Size limit per inference chunk, measured as bytes of text times the number of labels.
CHUNK_BUDGET = 32 << 20
FEATURE_CHUNK_BYTES = 64 << 10

CHAIN_WORDS = 32
WORDS_PER_STEP = 512
MIN_STEPS = 200
LEARNING_RATE = 0.1
TRANSITION_RATE = 0.5


def init_weights(n_labels: int) -> np.ndarray:
    return np.zeros((2 * n_labels + 2**HASH_BITS, n_labels), np.float32)


def normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase each word and strip non-letter characters."""
    return pc.replace_substring_regex(
        pc.utf8_lower(words.cast(pa.large_string())), NON_LETTER_PATTERN, ""
    )


def features(
    words: pa.Array, lexicons: Sequence[pa.Array]
) -> tuple[np.ndarray, np.ndarray]:
    """Extract features as parallel arrays of word index and weight row. Affixes and n-grams use UTF-8 bytes."""
    data, offsets = to_utf8_buffer(words)
    lengths = np.diff(offsets)
    n_labels = len(lexicons)
    byte_to_word = np.repeat(np.arange(len(words), dtype=np.int32), lengths)
    bytes_left = offsets[1:][byte_to_word] - np.arange(len(data))
    word_indices = []
    feature_ids = []
    ngrams = np.zeros(len(data), np.uint32)
    for n in range(1, MAX_NGRAM_LENGTH + 1):
        ngrams = ngrams << 8 | np.roll(data, 1 - n)
        starts = offsets[:-1][lengths >= n]
        ends = offsets[1:][lengths >= n]
        for idx, multiplier in (
            (bytes_left >= n, GRAM_HASH),
            (starts, PREFIX_HASH),
            (ends - n, SUFFIX_HASH),
        ):
            word_indices.append(byte_to_word[idx])
            feature_ids.append(
                (ngrams[idx] * multiplier >> 32 - HASH_BITS) + 2 * n_labels
            )
    for label, lexicon in enumerate(lexicons):
        word_indices.append(
            np.flatnonzero(
                pc.is_in(words, lexicon).to_numpy(zero_copy_only=False)
            ).astype(np.int32)
        )
        feature_ids.append(np.full(len(word_indices[-1]), n_labels + label, np.uint32))
    return np.concatenate(word_indices), np.concatenate(feature_ids)


def compute_potentials(
    weights: np.ndarray, word_indices: np.ndarray, feature_ids: np.ndarray, n_words: int
) -> np.ndarray:
    """Return exp(sum of feature weights) per word and label, scaled so that each word's maximum is 1."""
    scores = np.stack(
        [
            np.bincount(word_indices, column[feature_ids], n_words)
            for column in weights.T
        ],
        axis=1,
    )
    return np.exp(scores - scores.max(axis=1, keepdims=True)).astype(np.float32)


def forward_backward(
    potentials: np.ndarray, offsets: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-word label marginals and expected transition counts for the chains delimited by ``offsets``.

    The computation is vectorized across chains, sorted longest first, and rescaled at every word to avoid underflow.
    """
    lengths = np.diff(offsets)
    longest_first = np.argsort(-lengths)
    starts = offsets[longest_first]
    active_counts = np.searchsorted(
        -lengths[longest_first], -np.arange(lengths.max(initial=0))
    )
    exp_transitions = np.exp(transitions)
    ones = np.ones((len(transitions), 1), np.float32)

    marginals = np.empty_like(potentials)
    expected = np.zeros_like(exp_transitions)
    prior = np.ones((len(starts), len(exp_transitions)), np.float32)
    for position, n_active in enumerate(active_counts):
        idx = starts[:n_active] + position
        forward = prior[:n_active] * potentials[idx]
        marginals[idx] = forward = forward / (forward @ ones)
        prior = forward @ exp_transitions
    for position in range(len(active_counts) - 1, 0, -1):
        idx = starts[: active_counts[position]] + position
        forward = marginals[idx - 1]
        backward = marginals[idx] / (forward @ exp_transitions)
        expected += forward.T @ backward
        marginals[idx - 1] = forward * (backward @ exp_transitions.T)
    return marginals, expected * exp_transitions


def train(
    passages: pa.Array,
    passage_labels: np.ndarray,
    lexicons: Sequence[pa.Array],
    epochs: int,
) -> np.ndarray:
    """Fit maximum-likelihood weights with AdaGrad, treating the passages as one code-switched text."""
    words = split_texts(passages, after_white_space)
    n_labels = len(lexicons)
    word_indices, feature_ids = features(normalize_words(words.distinct), lexicons)
    counts = np.bincount(word_indices, minlength=len(words.distinct))
    word_features = pa.ListArray.from_arrays(
        lengths_to_offsets(counts), feature_ids[np.argsort(word_indices, kind="stable")]
    )
    one_hot_labels = np.eye(n_labels, dtype=np.float32)[
        np.repeat(passage_labels, np.diff(words.bounds))
    ]

    weights = init_weights(n_labels)
    grad_sq_sum = init_weights(n_labels) + 1
    starts = np.arange(0, len(one_hot_labels), WORDS_PER_STEP)
    for start in np.resize(starts, max(epochs * len(starts), MIN_STEPS)):
        targets = one_hot_labels[start : start + WORDS_PER_STEP]
        batch_features = word_features.take(
            words.numbers[start : start + WORDS_PER_STEP]
        )
        word_indices, feature_ids = (
            batch_features.value_parent_indices().to_numpy(),
            batch_features.values.to_numpy(),
        )
        chain_offsets = np.append(np.arange(0, len(targets), CHAIN_WORDS), len(targets))
        marginals, expected = forward_backward(
            compute_potentials(weights, word_indices, feature_ids, len(targets)),
            chain_offsets,
            weights[:n_labels],
        )

        transition_ends = np.flatnonzero(np.arange(len(targets)) % CHAIN_WORDS)
        active_ids, inverse = np.unique(feature_ids, return_inverse=True)
        feature_grad = np.stack(
            [
                np.bincount(inverse, error[word_indices], len(active_ids))
                for error in (targets - marginals).T
            ],
            axis=1,
        )
        for idx, rate, gradient in (
            (
                slice(n_labels),
                TRANSITION_RATE,
                targets[transition_ends - 1].T @ targets[transition_ends] - expected,
            ),
            (active_ids, LEARNING_RATE, feature_grad),
        ):
            grad_sq_sum[idx] += gradient**2
            weights[idx] += rate * gradient / np.sqrt(grad_sq_sum[idx])
    return weights


def label_texts(
    texts: pa.Array, weights: np.ndarray, lexicons: Sequence[pa.Array]
) -> pa.Array:
    """Return each text's ``shares`` (mean label probabilities over words containing a letter) and ``spans``."""
    results = []
    for chunk in chunk_slices(texts, CHUNK_BUDGET // len(lexicons)):
        words = split_texts(texts[chunk], after_white_space)
        normalized = normalize_words(words.distinct)
        batches = [
            normalized[word_slice]
            for word_slice in chunk_slices(normalized, FEATURE_CHUNK_BYTES)
        ] or [normalized]
        potentials = np.vstack(
            [
                compute_potentials(weights, *features(batch, lexicons), len(batch))
                for batch in batches
            ]
        )
        marginals, _ = forward_backward(
            potentials[words.numbers], words.bounds, weights[: len(lexicons)]
        )

        n_texts = len(words.bounds) - 1
        has_letter = pc.match_substring_regex(normalized, r"\p{L}").to_numpy(
            zero_copy_only=False
        )[words.numbers]
        word_to_text = np.repeat(np.arange(n_texts), np.diff(words.bounds))
        totals = np.stack(
            [
                np.bincount(word_to_text, probs * has_letter, n_texts)
                for probs in marginals.T
            ],
            axis=1,
        )
        shares = totals / np.maximum(totals.sum(axis=1, keepdims=True), 1e-9)
        share_lists = pa.ListArray.from_arrays(
            np.arange(n_texts + 1) * len(lexicons), shares.ravel()
        )
        results.append(
            pa.StructArray.from_arrays(
                [share_lists, _build_label_spans(words, marginals.argmax(axis=1))],
                ["shares", "spans"],
            )
        )
    release_memory()
    return pa.concat_arrays(results)


def _build_label_spans(
    words: DictionaryEncodedWords, labels: np.ndarray
) -> pa.ListArray:
    """Group each text's consecutive words with the same label into spans, with start and length in characters."""
    char_offsets = lengths_to_offsets(
        pc.utf8_length(words.distinct.cast(pa.large_string())).to_numpy()[words.numbers]
    )
    boundaries = np.union1d(np.flatnonzero(np.diff(labels)) + 1, words.bounds)
    span_offsets = np.searchsorted(boundaries, words.bounds)
    starts = char_offsets[boundaries[:-1]] - np.repeat(
        char_offsets[words.bounds[:-1]], np.diff(span_offsets)
    )
    fields = (
        labels[boundaries[:-1]].astype(np.int32),
        starts,
        np.diff(char_offsets[boundaries]),
    )
    return pa.ListArray.from_arrays(
        span_offsets, pa.StructArray.from_arrays(fields, ["label", "start", "length"])
    )
