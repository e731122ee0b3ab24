"""Shingling, MinHash LSH banding, odd sketches, and pairwise comparison within a tile or cell."""

import math
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest, xxh3_128_digest

MAX_BANDS = 64


@dataclass(frozen=True)
class SimilaritySettings:
    """Settings for matching texts whose word shingle sets have a Jaccard similarity of at least ``percent``.

    Banding is chosen so that a pair exactly at the threshold shares no band with probability at most ``miss_chance``.
    The sketch filter accepts the pair unless its distance is over ``sigmas`` standard deviations above the mean.
    """

    shingle_words: int = 5
    percent: int = 75
    samples: int = 512
    sketch_bits: int = 1024
    miss_chance: float = 1e-6
    sigmas: float = 5.0
    seed: int = 1

    @cached_property
    def banding(self) -> tuple[int, int]:
        """The most selective (bands, rows per band) configuration that meets the false negative bound."""
        for rows in range(16, 0, -1):
            band_miss_prob = max(1 - (self.percent / 100) ** rows, self.miss_chance)
            bands = (
                math.ceil(math.log(self.miss_chance) / math.log(band_miss_prob))
                if band_miss_prob < 1
                else math.inf
            )
            if bands <= MAX_BANDS and bands * rows <= self.samples:
                return bands, rows
        raise ValueError(f"{self.percent}% is too low a similarity to find by banding")

    @cached_property
    def max_distance(self) -> float:
        """The maximum Hamming distance between a matching pair's odd sketches. Each differing sample flips two bits."""
        threshold = self.percent / 100
        bits = self.sketch_bits
        flips = 2 * self.samples * (1 - threshold)
        decay = math.exp(-2 * flips / bits)
        variance = bits / 4 * (1 - decay**2) + decay**2 * (
            2 * flips * threshold - flips
        )
        return bits / 2 * (1 - decay) + self.sigmas * math.sqrt(variance)

    @cached_property
    def multipliers(self) -> np.ndarray:
        """Random odd multipliers: one row each for hashing shingles, permuting them, and hashing samples."""
        return np.random.PCG64(self.seed).random_raw((3, self.samples)) | 1


def shingle_set(text: bytes, similarity: SimilaritySettings) -> np.ndarray:
    """Return a text's sorted, distinct 64-bit shingle hashes. Lowercasing and whitespace splitting are ASCII-only."""
    word_hashes = np.fromiter(map(xxh3_64_intdigest, text.lower().split()), np.uint64)
    if not len(word_hashes):
        return word_hashes
    hashes = np.sort(
        np.correlate(
            word_hashes,
            similarity.multipliers[
                0, : min(similarity.shingle_words, len(word_hashes))
            ],
        )
    )
    return hashes[np.concatenate([[True], hashes[1:] != hashes[:-1]])]


def signature(text: bytes, similarity: SimilaritySettings) -> dict:
    """Compute a text's shingle count, shingle set digest, LSH bucket per band, and odd sketch."""
    shingles = shingle_set(text, similarity)
    if not len(shingles):
        return {"n_shingles": 0}
    values = (shingles >> 32).astype(np.uint32) | 1
    permutations = similarity.multipliers[1].astype(np.uint32)
    minhashes = values[0] * permutations
    for start in range(0, len(values), 128):
        np.minimum(
            minhashes,
            np.multiply.outer(values[start : start + 128], permutations).min(axis=0),
            out=minhashes,
        )

    hashed = minhashes * similarity.multipliers[2]
    bands, rows = similarity.banding
    flips = np.bincount(
        (hashed >> 32).astype(np.int64) % similarity.sketch_bits,
        minlength=similarity.sketch_bits,
    )
    return {
        "n_shingles": len(shingles),
        "set_digest": xxh3_128_digest(shingles),
        "buckets": hashed[: bands * rows]
        .reshape(bands, rows)
        .sum(axis=1)
        .view(np.int64),
        "sketch": np.packbits(flips & 1).tobytes(),
    }


def nearest_in_tile(
    members: pa.StructArray, similarity: SimilaritySettings
) -> np.ndarray:
    """Find each member's nearest candidate, if any. Output rows are node, neighbor, distance and total shingles."""
    nodes, sizes = (members.field(name).to_numpy() for name in ("node", "n_shingles"))
    distances = _hamming_distances(members, np.arange(len(nodes)), similarity)
    matched = np.flatnonzero(distances.min(axis=1) <= similarity.max_distance)
    nearest = distances[matched].argmin(axis=1)
    return np.stack(
        [
            nodes[matched],
            nodes[nearest],
            distances[matched, nearest],
            sizes[matched] + sizes[nearest],
        ]
    )


def links_in_tile(
    members: pa.StructArray, similarity: SimilaritySettings
) -> np.ndarray:
    """Verify all candidates of members flagged ``seeks`` by exact Jaccard, returning one edge per component merge."""
    nodes, components = (
        members.field(name).to_numpy().copy() for name in ("node", "component")
    )
    query_indices = np.flatnonzero(
        members.field("seeks").to_numpy(zero_copy_only=False)
    )
    texts = members.field("text").cast(pa.large_binary())
    edges = [np.zeros((2, 0), np.int64)]
    get_shingles = cache(lambda idx: shingle_set(texts[idx].as_py(), similarity))
    for query, distances in zip(
        query_indices, _hamming_distances(members, query_indices, similarity)
    ):
        candidates = np.flatnonzero(
            (distances <= similarity.max_distance) & (components != components[query])
        )
        if len(candidates):
            matches = candidates[
                _meets_jaccard_threshold(
                    get_shingles(query),
                    [get_shingles(idx) for idx in candidates],
                    similarity,
                )
            ]
            matched_components, first_indices = np.unique(
                components[matches], return_index=True
            )
            components[np.isin(components, matched_components)] = components[query]
            edges.append(
                np.stack(
                    np.broadcast_arrays(nodes[query], nodes[matches[first_indices]])
                )
            )
    return np.hstack(edges)


def verify_pairs(
    pairs: pa.Table, texts: pa.Table, similarity: SimilaritySettings
) -> pa.Table:
    """Return the node pairs (``a``, ``b``) whose exact Jaccard similarity meets the threshold."""
    text_bytes = texts["text"].cast(pa.large_binary()).to_pylist()
    shingles = {
        node: shingle_set(text, similarity)
        for node, text in zip(texts["node"].to_pylist(), text_bytes)
    }
    node_pairs = zip(pairs["a"].to_pylist(), pairs["b"].to_pylist())
    is_match = np.fromiter(
        (
            _meets_jaccard_threshold(shingles[a], [shingles[b]], similarity)[0]
            for a, b in node_pairs
        ),
        bool,
    )
    return pairs.select(["a", "b"]).filter(is_match)


def _hamming_distances(
    members: pa.StructArray, query_indices: np.ndarray, similarity: SimilaritySettings
) -> np.ndarray:
    """Return sketch distances from each query to each member, or ``sketch_bits + 1`` where no new edge is possible.

    ``n_shared`` counts the shingles a set shares with any other set, so a pair's smaller value bounds its overlap.
    """
    components, sizes, n_shared = (
        members.field(name).to_numpy()
        for name in ("component", "n_shingles", "n_shared")
    )
    sketches = np.frombuffer(
        b"".join(members.field("sketch").to_pylist()), np.uint64
    ).reshape(len(members), -1)
    distances = np.bitwise_count(sketches[query_indices, None] ^ sketches).sum(
        axis=2, dtype=np.int64
    )
    max_overlap = np.minimum.outer(n_shared[query_indices], n_shared)
    can_match = 100 * max_overlap >= similarity.percent * (
        np.add.outer(sizes[query_indices], sizes) - max_overlap
    )
    return np.where(
        can_match & (components[query_indices, None] != components),
        distances,
        similarity.sketch_bits + 1,
    )


def _meets_jaccard_threshold(
    query: np.ndarray, candidates: list[np.ndarray], similarity: SimilaritySettings
) -> np.ndarray:
    """Check which candidate sets meet the threshold against the sorted ``query`` set. All sets must be non-empty."""
    sizes = np.fromiter(map(len, candidates), np.int64)
    candidate_shingles = np.concatenate(candidates)
    is_shared = (
        query.take(np.searchsorted(query, candidate_shingles), mode="clip")
        == candidate_shingles
    )
    overlap = np.add.reduceat(is_shared, np.cumsum(sizes) - sizes, dtype=np.int64)
    return 100 * overlap >= similarity.percent * (len(query) + sizes - overlap)
