"""Byte-level BPE encoding and decoding as Spark expressions.

Words are deduplicated within each partition. A higher-order function converts each word to an array of byte tokens
and applies merges in rank order, looking up pairs in a literal rank table. No shuffle is required. Decoding
concatenates the bytes of each token.
"""

import base64
import json
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewick.llm.batches import limit_arrow_batches
from tidewick.llm.expressions import let
from tidewick.llm.kernels.pre_tokens import (
    LONG_WORD_BYTES,
    pre_tokenize_batches,
    documents_of_blocks,
)
from tidewick.llm.kernels.words import find_unmergeable_byte_pairs

# Two token ids and a rank pack into one 64-bit integer. The maximum value is a sentinel for "no token" and "no merge".
ID_BITS = 20
NO_MERGE = 2**ID_BITS - 1

MAX_DISPLACEMENTS = 500


@dataclass(frozen=True)
class Vocabulary:
    """The bytes of each token, indexed by id. A token's id is also the rank of the merge that produces it."""

    pieces: Sequence[bytes]

    @classmethod
    def read(cls, path: Path | str) -> "Vocabulary":
        """Read a rank file with one Base64-encoded token and its rank per line."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        pieces = {
            int(rank): base64.b64decode(token) for token, rank in filter(None, lines)
        }
        if max(pieces) >= NO_MERGE or not {bytes([byte]) for byte in range(256)} <= set(
            pieces.values()
        ):
            raise ValueError(
                f"{path} must have a token for every byte, and ranks below {NO_MERGE}"
            )
        return cls([pieces.get(rank, b"") for rank in range(max(pieces) + 1)])

    @cached_property
    def ranks(self) -> dict[bytes, int]:
        return {piece: rank for rank, piece in enumerate(self.pieces)}

    @cached_property
    def ranked_bytes(self) -> list[int]:
        """Lookup table from (byte, next byte or end of word) to the packed merge rank and first byte's token id."""
        byte_tokens = [bytes([byte]) for byte in range(256)]
        merges = (
            [
                *(self.ranks.get(left + right, NO_MERGE) for right in byte_tokens),
                NO_MERGE,
            ]
            for left in byte_tokens
        )
        return [
            rank << ID_BITS | self.ranks[left]
            for left, ranks in zip(byte_tokens, merges)
            for rank in ranks
        ]

    @cached_property
    def rank_table(self) -> list[int]:
        """Lookup table from a pair of token ids to its merge rank.

        Spark's ``MAP`` lookup is a linear scan, so this is a cuckoo hash table with two candidate slots per pair.
        Each entry packs the pair into its high bits and the rank into its low bits.
        """
        ranks = self.ranks
        splits = (
            (piece[:i], piece[i:], rank)
            for piece, rank in ranks.items()
            for i in range(1, len(piece))
        )
        merges = (
            (ranks[left], ranks[right], rank)
            for left, right, rank in splits
            if left in ranks and right in ranks
        )
        entries = [
            (left << ID_BITS | right) << ID_BITS | rank for left, right, rank in merges
        ]
        size = 2 * (5 * len(entries) // 4) + 5
        while not (table := _build_cuckoo_table(entries, size)):
            size += 2 * (size // 32 + 1)
        return table


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each row's ``doc_id`` and the token ``ids`` of its full text. Special tokens are encoded as plain text.

    ``id_bytes`` holds the same ids as little-endian unsigned 32-bit integers. Null or empty text yields no ids.
    Duplicate rows and null ids are encoded as usual, other columns are ignored, and empty input gives an empty result.

    Each distinct word is encoded once per partition, so partitions should hold at least 100 MB of text.
    """
    limit_arrow_batches(docs.sparkSession)
    unmergeable_pairs = find_unmergeable_byte_pairs(vocabulary.pieces)
    blocks = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        lambda batches: pre_tokenize_batches(batches, unmergeable_pairs),
        "words ARRAY<BINARY>, doc_ids ARRAY<BIGINT>, bounds ARRAY<INT>, numbers BINARY, first BIGINT",
    )
    merged = blocks.withColumn("words", merge_words(F.col("words"), vocabulary))
    return merged.mapInArrow(
        documents_of_blocks, "doc_id BIGINT, ids ARRAY<INT>, id_bytes BINARY"
    )


def merge_words(words: Column, vocabulary: Vocabulary) -> Column:
    """Apply BPE merges to an array of non-empty binary words and return each word's token ids."""
    byte_ranks = _array_literal(vocabulary.ranked_bytes, "ARRAY<BIGINT>")

    def pack_bytes(codes: Column) -> Column:
        return F.transform(
            codes,
            lambda code, i: byte_ranks[
                code * 257 + F.coalesce(F.get(codes, i + 1), F.lit(256))
            ],
        )

    def encode_word(word: Column, table: Column) -> Column:
        merger = _BpeMerger(table, vocabulary)
        tokens = let(
            F.transform(
                F.split(F.decode(word, "ISO-8859-1"), ""), lambda byte: F.ascii(byte)
            ),
            pack_bytes,
        )
        is_short = F.length(word) <= LONG_WORD_BYTES
        merged = let(
            tokens,
            lambda arr: F.when(is_short, merger.one_by_one(arr)).otherwise(
                merger.rank_by_rank(arr)
            ),
        )
        return F.transform(merged, lambda token: token.bitwiseAND(NO_MERGE).cast("int"))

    rank_table = _array_literal(vocabulary.rank_table, "ARRAY<BIGINT>")
    return let(
        rank_table,
        lambda table: F.transform(words, lambda word: encode_word(word, table)),
    )


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to bytes. Null input returns null, and out-of-vocabulary ids are skipped."""
    # array_join only accepts strings, but casting between string and binary preserves every byte.
    encoded = [base64.b64encode(piece).decode() for piece in vocabulary.pieces]
    pieces = _array_literal(encoded, "ARRAY<BINARY>").cast("array<string>")
    return F.array_join(F.transform(ids, lambda token: F.get(pieces, token)), "").cast(
        "binary"
    )


@dataclass(frozen=True)
class _BpeMerger:
    """Two equivalent BPE strategies. Both repeatedly merge the lowest-ranked adjacent pair, leftmost first.

    Each array element packs a token id (low bits) with the rank of its merge with the next token (high bits). The
    minimum element therefore identifies the next merge, and its rank is the id of the merged token.
    """

    table: Column
    vocabulary: Vocabulary

    def ranked(self, left: Column, right: Column) -> Column:
        """Pack ``left`` with the rank of its merge with ``right``. XOR clears only the matching entry's high bits."""

        def look_up_rank(pair: Column) -> Column:
            entries = (
                self.table[pair % modulus]
                for modulus in _moduli(len(self.vocabulary.rank_table))
            )
            return F.least(
                *(entry.bitwiseXOR(pair) for entry in entries), F.lit(NO_MERGE)
            )

        rank = let(
            F.shiftleft(F.shiftleft(left, ID_BITS).bitwiseOR(right), ID_BITS),
            look_up_rank,
        )
        return F.shiftleft(rank, ID_BITS).bitwiseOR(left)

    def one_by_one(self, word: Column) -> Column:
        """Apply one merge per iteration, recomputing only the two affected ranks."""

        def merge_at(tokens: Column, pos: Column, new_id: Column) -> Column:
            prev_id, next_id = (
                F.get(tokens, pos + offset).bitwiseAND(NO_MERGE) for offset in (-2, 1)
            )
            merged = self.ranked(new_id, next_id)
            suffix = F.slice(tokens, pos + 2, LONG_WORD_BYTES)
            segments = F.array(
                F.slice(tokens, 1, pos - 2),
                F.array(self.ranked(prev_id, new_id), merged),
                suffix,
            )
            return F.flatten(
                F.when(pos > 1, segments).otherwise(F.array(F.array(merged), suffix))
            )

        def merge_best(tokens: Column, best: Column) -> Column:
            best_pos = F.array_position(tokens, best).cast("int")
            new_id = F.shiftright(best, ID_BITS)
            return F.when(
                best < NO_MERGE << ID_BITS,
                let(best_pos, lambda pos: merge_at(tokens, pos, new_id)),
            ).otherwise(tokens)

        return F.aggregate(
            word,
            word,
            lambda tokens, _: let(F.array_min(tokens), partial(merge_best, tokens)),
        )

    def rank_by_rank(self, word: Column) -> Column:
        """Apply all merges of one rank per iteration, so the vocabulary size bounds the iterations for long words.

        The iterations run in two nested loops, which lets a fully merged word skip most of the remaining ones.
        """

        def merge_all(tokens: Column, best: Column) -> Column:
            mask = F.array_join(
                F.transform(
                    tokens, lambda token: F.when(token == best, "1").otherwise("0")
                ),
                "",
            )
            # Left-to-right replacement resolves overlapping pairs: of three identical tokens, the first two merge.
            actions = F.split(F.regexp_replace(mask, "1.", "+-"), "")

            def apply_action(token: Column, action: Column) -> Column:
                return F.when(action == "0", token.bitwiseAND(NO_MERGE)).when(
                    action == "+", F.shiftright(token, ID_BITS)
                )

            merged = F.array_compact(F.zip_with(tokens, actions, apply_action))
            return let(
                merged,
                lambda ids: F.transform(
                    ids, lambda token, i: self.ranked(token, F.get(ids, i + 1))
                ),
            )

        def repeat(initial: Column, step: Callable[[Column], Column]) -> Column:
            def maybe_step(tokens: Column, _: Column) -> Column:
                return F.when(
                    F.array_min(tokens) < NO_MERGE << ID_BITS, step(tokens)
                ).otherwise(tokens)

            return F.aggregate(
                F.sequence(F.lit(0), F.lit(math.isqrt(len(self.vocabulary.pieces)))),
                initial,
                maybe_step,
            )

        return repeat(
            word,
            partial(
                repeat,
                step=lambda tokens: let(
                    F.array_min(tokens), partial(merge_all, tokens)
                ),
            ),
        )


def _moduli(size: int) -> tuple[int, int]:
    return size, size - 2


def _build_cuckoo_table(entries: list[int], size: int) -> list[int] | None:
    """Build a cuckoo hash table keyed by token pair, or return None if an insert reaches ``MAX_DISPLACEMENTS``."""
    table = [NO_MERGE] * size
    for entry in entries:
        slot = None
        for _ in range(MAX_DISPLACEMENTS):
            first_slot, second_slot = (
                (entry & ~NO_MERGE) % modulus for modulus in _moduli(size)
            )
            slot = second_slot if slot == first_slot else first_slot
            entry, table[slot] = table[slot], entry
            if entry == NO_MERGE:
                break
        else:
            return None
    return table


def _array_literal(values: list, data_type: str) -> Column:
    """Build a large array literal from JSON, which reaches Spark in one call and is then constant-folded."""
    return F.from_json(F.lit(json.dumps(values, separators=(",", ":"))), data_type)
