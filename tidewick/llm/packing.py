"""Pack documents into nearly full training sequences with balanced compute cost.

Attention does not cross document boundaries, so a sequence with one long document costs more than one with many short
documents. Each piece gets a linear plus quadratic cost, and pieces are assigned greedily, longest first, to the
lowest-cost sequence with enough remaining capacity.
"""

import math
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidewick.llm.batches import limit_arrow_batches
from tidewick.llm.expressions import WHITE_SPACE, null_to_empty
from tidewick.llm.kernels.sequences import pack_sequences, tokenize_batches
from tidewick.operators.skew import join_lookup
from tidewick.workspace import (
    checkpoint_and_count,
    repartition_by_keys,
    stage_as_parquet,
)

BYTES_PER_ID = 4

# Pieces with more copies than this are spread across pools to avoid skew.
MAX_COPIES_PER_POOL = 16


@dataclass(frozen=True)
class PackingSettings:
    """Settings for sequence packing.

    ``attention_parity`` is the length at which a piece's attention costs as much as its linear layers, about six times
    the model's hidden size. Pieces are packed in random pools of about ``pool_sequences`` sequences, each in one task.
    """

    capacity: int = 4096
    attention_parity: int = 6 * 2048
    pool_sequences: int = 512

    def cost(self, length: Column) -> Column:
        """Return a piece's compute cost, in units of the linear-layer cost of one token."""
        return length + length * length / self.attention_parity


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: Path | str,
    eos_id: int,
    packing: PackingSettings = PackingSettings(),
) -> DataFrame:
    """Tokenize each row, append ``eos_id``, and split into pieces only where the sequence capacity is exceeded.

    Returns one row per piece: ``doc_id``, ``start`` within the document, ``length``, ``doc_tokens``, and ``ids`` as
    little-endian unsigned 32-bit integers. A null or empty text yields only ``eos_id``. Duplicate rows and rows with
    null ids are tokenized normally, and other columns are ignored. Each word is encoded once per partition, so large
    partitions are more efficient.
    """
    limit_arrow_batches(docs.sparkSession)
    tokenizer = Tokenizer.from_file(str(tokenizer_path))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    encode_by_word = _drops_white_space(tokenizer)
    capacity = packing.capacity
    # The broadcast size depends on the vocabulary, not the corpus.
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)
    return docs.select(
        F.col("doc_id").cast("long"), null_to_empty("text").alias("text")
    ).mapInArrow(
        lambda batches: tokenize_batches(
            batches, broadcast_tokenizer.value, encode_by_word, eos_id, capacity
        ),
        "doc_id BIGINT, start BIGINT, length BIGINT, doc_tokens BIGINT, ids BINARY",
    )


def assign_sequences(
    pieces: DataFrame, packing: PackingSettings = PackingSettings()
) -> DataFrame:
    """Add each piece's ``cost``, ``sequence_id`` and ``offset``. Pieces fill a sequence contiguously from offset 0.

    Sequence ids are unique but not consecutive. Pieces of equal length are assigned in ``doc_id`` and ``start``
    order, and each copy of a duplicate piece gets its own position. Empty input gives an empty result.
    """
    with_cost = pieces.drop("sequence_id", "offset").withColumn(
        "cost", packing.cost(F.col("length"))
    )
    staged = stage_as_parquet(
        with_cost.select(
            F.struct("*").alias("piece"), F.monotonically_increasing_id().alias("row")
        ),
        "pieces",
    )
    total_tokens, max_length = staged.select(
        F.sum("piece.length"), F.max("piece.length")
    ).first()
    if (max_length or 0) > (capacity := packing.capacity):
        raise ValueError(
            f"a piece of {max_length} tokens does not fit a sequence of {capacity}"
        )

    def pack_pool(key: tuple[pa.Scalar], pool: pa.Table) -> pa.Table:
        sort_keys = [
            ("length", "descending"),
            ("doc_id", "ascending"),
            ("start", "ascending"),
        ]
        sorted_pieces = pa.Table.from_struct_array(pool["piece"]).sort_by(sort_keys)
        sequence_ids, offsets = pack_sequences(
            sorted_pieces["length"].to_numpy(),
            sorted_pieces["cost"].to_numpy(),
            capacity,
        )
        assignments = {
            "sequence_id": key[0].as_py() << 32 | sequence_ids,
            "offset": offsets,
        }
        return pa.table({"piece": sorted_pieces.to_struct_array(), **assignments})

    pooled = _with_pool(
        staged, math.ceil((total_tokens or 1) / (packing.pool_sequences * capacity))
    )
    schema = pooled.selectExpr(
        "piece", "bigint(NULL) AS sequence_id", "bigint(NULL) AS offset"
    ).schema
    return (
        repartition_by_keys(pooled, "pool")
        .groupBy("pool")
        .applyInArrow(pack_pool, schema)
        .select("piece.*", "sequence_id", "offset")
    )


def build_sequences(
    assigned_pieces: DataFrame,
    pad_id: int = 0,
    packing: PackingSettings = PackingSettings(),
) -> DataFrame:
    """Return one row per sequence with its ``ids``, its piece ``lengths`` for the attention mask, and its ``cost``.

    Each sequence is padded to capacity with ``pad_id``, unless its length is a power of two.
    """
    pieces = F.sort_array(F.collect_list(F.struct("offset", "length", "ids"))).alias(
        "pieces"
    )
    n_tokens = F.col("n_tokens")
    pad_length = (
        F.when(F.bit_count(n_tokens) == 1, 0)
        .otherwise(packing.capacity - n_tokens)
        .cast("int")
    )
    token_bytes = F.array_join(F.col("pieces.ids").cast("array<string>"), "").cast(
        "binary"
    )
    padding = F.unhex(
        F.repeat(F.lit(pad_id.to_bytes(BYTES_PER_ID, "little").hex()), pad_length)
    )
    totals = F.sum("length").alias("n_tokens"), F.sum("cost").alias("cost")
    sequences = assigned_pieces.groupBy("sequence_id").agg(pieces, *totals)
    columns = {"ids": F.concat(token_bytes, padding), "lengths": F.col("pieces.length")}
    return sequences.withColumns(columns).drop("pieces")


def _with_pool(pieces: DataFrame, n_pools: int) -> DataFrame:
    """Assign each piece a ``pool`` by hashing its ``doc_id`` and ``start``, or its unique ``row`` id for hot keys."""
    keyed_pieces = pieces.withColumn(
        "identity", F.xxhash64("piece.doc_id", "piece.start")
    )
    hot_keys = (
        keyed_pieces.groupBy("identity")
        .count()
        .filter(F.col("count") > MAX_COPIES_PER_POOL)
    )
    pool_hash = F.when(F.isnull("count"), F.col("identity")).otherwise(
        F.xxhash64("row")
    )
    joined = join_lookup(
        keyed_pieces, checkpoint_and_count(hot_keys), "identity", "row", "left"
    )
    return joined.select("piece", F.pmod(pool_hash, F.lit(n_pools)).alias("pool"))


def _drops_white_space(tokenizer: Tokenizer) -> bool:
    """Check whether whitespace only separates words, so encoding a text word by word gives the same token ids."""

    def encode(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    return not encode(WHITE_SPACE) and all(
        encode(f"of{space}the") == encode("of") + encode("the") for space in WHITE_SPACE
    )
