"""Near-duplicate detection using MinHash LSH and odd sketches (Mitzenmacher et al., 2014).

1. Documents with identical shingle sets collapse into one node, so exact duplicates are never compared.
2. Nodes that match in a band share a bucket. Buckets are split into tiles of bounded size.
3. Within a tile, the popcount of the XOR of two odd sketches selects candidate pairs that may reach the threshold.
4. Candidates are verified on their full shingle sets, and the resulting edges are merged into connected components.

Each node is first compared only with its nearest neighbors, which connects a large near-duplicate cluster with a few
edges per member. A checksum then identifies the components that contain every member of all their buckets and are
therefore resolved (Ahn et al., 2012). Among the rest, every pair that still spans two components is checked. This runs
inside the tiles, which return only the edges that merge components, so the pairs of a large cluster are never
materialized as rows.
"""

import itertools
import logging
import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tidewick.llm.batches import limit_arrow_batches
from tidewick.llm.components import merge_components
from tidewick.llm.expressions import document_key
from tidewick.llm.kernels.minhash import (
    SimilaritySettings,
    verify_pairs,
    links_in_tile,
    nearest_in_tile,
    shingle_set,
    signature,
)
from tidewick.operators.skew import join_lookup
from tidewick.workspace import (
    SizedDataFrame,
    checkpoint_and_count,
    checkpoint_df,
    get_shuffle_partitions,
    repartition_by_keys,
    stage_as_parquet,
)

log = logging.getLogger(__name__)

SIGNATURE = pa.struct(
    {
        "n_shingles": pa.int64(),
        "set_digest": pa.binary(),
        "buckets": pa.list_(pa.int64()),
        "sketch": pa.binary(),
    }
)

# A node takes one extra slot in its block per SHINGLES_PER_SLOT shingles, which bounds the amount of text in a tile.
BLOCK_NODES = 256
SHINGLES_PER_SLOT = 4096

NEAREST_NEIGHBORS = 3
TILES_PER_BATCH = 32
SHINGLES_PER_CELL = 2_000_000
CELLS_PER_PARTITION = 4


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    block_nodes: int = BLOCK_NODES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its component) and ``kept``.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than a shingle counts as one shingle.
    Null and blank texts have no shingles and no edges. Rows are matched on text alone, regardless of shared ids.
    Exactly one row per connected component is kept, even among duplicate rows: one with the smallest id, with null
    ids ordered last. Other columns are ignored, and empty input gives an empty result.
    """
    return _assign_duplicate_groups(docs, similarity, block_nodes).drop("document")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` keeps, unchanged. Break ties on id and text by smallest JSON."""
    per_document = _assign_duplicate_groups(docs, similarity, BLOCK_NODES).groupBy(
        "document"
    )
    keep_flags = per_document.agg(
        F.every("kept").alias("all_stay"), F.some("kept").alias("one_stays")
    )
    duplicate_keys = checkpoint_and_count(keep_flags.where("NOT all_stay"))
    keyed_docs = docs.select(
        document_key().alias("document"), F.struct("*").alias("row")
    )
    deduplicated = keyed_docs.join(duplicate_keys.for_join, "document", "left_anti")
    if (tied_keys := checkpoint_and_count(duplicate_keys.rows.where("one_stays"))).size:
        tied_rows = keyed_docs.join(tied_keys.for_join, "document", "left_semi")
        deduplicated = deduplicated.union(
            tied_rows.groupBy("document").agg(F.min_by("row", F.to_json("row")))
        )
    return deduplicated.select("row.*")


def _assign_duplicate_groups(
    docs: DataFrame, similarity: SimilaritySettings, block_nodes: int
) -> DataFrame:
    """Compute the result of ``find_near_duplicates``, plus each row's ``document`` key."""
    limit_arrow_batches(docs.sparkSession)
    signatures = stage_as_parquet(_compute_signatures(docs, similarity), "signatures")
    shingle_sets = (
        signatures.where("n_shingles > 0")
        .groupBy("set_digest")
        .agg(F.min("row").alias("node"), F.count("*").alias("n"))
    )
    doc_nodes = signatures.select("document", "row", "n_shingles", "set_digest")
    doc_nodes = join_lookup(
        doc_nodes,
        checkpoint_and_count(shingle_sets.where("n > 1").drop("n")),
        "set_digest",
        "row",
        "left",
    )
    doc_nodes = checkpoint_df(
        doc_nodes.withColumn("node", F.coalesce("node", "row")).drop("set_digest")
    )

    representatives = signatures.join(
        checkpoint_and_count(doc_nodes.where("row != node").select("row")).for_join,
        "row",
        "left_anti",
    )
    nodes = checkpoint_and_count(
        _filter_to_shared_buckets(representatives.withColumnRenamed("row", "node"))
    )
    keyed_docs = docs.select(document_key().alias("document"), "text")
    texts = keyed_docs.join(
        nodes.for_join.select("document", "node"), "document"
    ).select("node", "text")
    components = _find_connected_components(
        nodes, stage_as_parquet(texts.distinct(), "texts"), similarity, block_nodes
    )

    doc_nodes = join_lookup(doc_nodes, components, "node", "row", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    precedence = F.struct(
        F.isnull("document.doc_id").alias("has_no_id"), "document", "row"
    )
    groups = doc_nodes.groupBy("component").agg(
        F.min(precedence).alias("first"), F.count("*").alias("n")
    )
    return join_lookup(
        doc_nodes,
        checkpoint_and_count(groups.where("n > 1")),
        "component",
        "row",
        "left",
    ).select(
        "document.doc_id",
        "n_shingles",
        F.coalesce("first.document.doc_id", "document.doc_id").alias("component_id"),
        (F.coalesce("first.row", "row") == F.col("row")).alias("kept"),
        "document",
    )


def _compute_signatures(docs: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    """Return each row's key and signature, and a ``row`` id that is unique once the result is materialized."""

    @F.arrow_udf(from_arrow_type(SIGNATURE))
    def signature_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [signature(text.as_py() or b"", similarity) for text in texts], SIGNATURE
        )

    signatures = docs.select(
        document_key().alias("document"),
        signature_udf(F.col("text").cast("binary")).alias("signature"),
    )
    return signatures.select(
        "document", F.monotonically_increasing_id().alias("row"), "signature.*"
    )


def _filter_to_shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return the nodes that share a bucket, with those ``buckets`` (deduplicated by member set) and their sizes.

    The XOR of ``checksum`` over a set of nodes is 0 if they share no bucket with a node outside the set, and almost
    certainly nonzero otherwise. Each bucket membership XORs a hash into the checksum, and the bucket's first node XORs
    in the hashes of all its members again, so a complete bucket cancels out.
    """
    memberships = nodes.select(
        "node", _slot_count().alias("places"), F.explode("buckets").alias("bucket")
    )
    membership_hash = F.xxhash64("node", "bucket")
    buckets = memberships.groupBy("bucket").agg(
        F.count("*").alias("n"),
        F.sum("places").alias("size"),
        F.min("node").alias("first"),
        F.bit_xor(F.xxhash64("node")).alias("members"),
        F.bit_xor(membership_hash).alias("marks"),
    )
    shared_memberships = join_lookup(
        memberships, checkpoint_and_count(buckets.where("n > 1")), "bucket", "node"
    )
    per_node = shared_memberships.groupBy("node").agg(
        F.expr("collect_set(struct(members AS bucket, size)) AS buckets"),
        F.bit_xor(
            membership_hash.bitwiseXOR(F.expr("if(node = first, marks, 0)"))
        ).alias("checksum"),
    )
    return nodes.selectExpr(
        "node", "document", "n_shingles", "n_shingles AS n_shared", "sketch"
    ).join(per_node, "node")


def _find_connected_components(
    nodes: SizedDataFrame,
    texts: DataFrame,
    similarity: SimilaritySettings,
    block_nodes: int,
) -> SizedDataFrame:
    """Assign each ``node`` a ``component``, repeating the neighbor search while it finds more edges than nodes."""

    def find_nearest_edges(members: DataFrame) -> SizedDataFrame:
        return _verify_candidate_pairs(
            _find_nearest_pairs(members, similarity, block_nodes), texts, similarity
        )

    singletons = nodes.rows.withColumn("component", F.col("node"))
    edges = find_nearest_edges(singletons.select("*", F.inline("buckets")))
    components = merge_components(
        nodes._replace(rows=singletons.select("node", "component")), edges
    )
    unresolved = _filter_to_unresolved_components(nodes.rows, components)
    if not unresolved.size:
        return components
    pending_nodes = checkpoint_and_count(
        _open_members(unresolved.rows, components).select("node").distinct()
    )
    candidates = checkpoint_and_count(
        _filter_by_shared_shingles(
            nodes.rows, texts.join(pending_nodes.for_join, "node"), similarity
        )
    )
    if not candidates.size:
        return components
    while edges.size > candidates.size > block_nodes:
        edges = find_nearest_edges(_open_members(candidates.rows, components))
        components = merge_components(components, edges)
    members = _open_members(candidates.rows, components)
    return merge_components(
        components, _find_remaining_edges(members, similarity, block_nodes)
    )


def _filter_to_unresolved_components(
    nodes: DataFrame, components: SizedDataFrame
) -> SizedDataFrame:
    """Return the nodes of components that share a bucket with another component, using checksums, not bucket scans."""
    node_components = nodes.join(components.for_join, "node")
    checksums = node_components.groupBy("component").agg(
        F.bit_xor("checksum").alias("sum")
    )
    members = join_lookup(
        node_components,
        checkpoint_and_count(checksums.where("sum != 0")),
        "component",
        "node",
    )
    return checkpoint_and_count(members.select("node", "n_shingles", "buckets"))


def _open_members(nodes: DataFrame, components: SizedDataFrame) -> DataFrame:
    """Return the members of multi-component buckets, with each bucket's ``size`` and ``largest`` component."""
    members = (
        nodes.join(components.for_join, "node")
        .withColumn("bucket", F.explode("buckets.bucket"))
        .drop("buckets")
    )
    component_sizes = members.groupBy("bucket", "component").agg(
        F.sum(_slot_count()).alias("n")
    )
    largest = F.struct(
        F.max("n").alias("n"), F.max_by("component", "n").alias("component")
    )
    buckets = component_sizes.groupBy("bucket").agg(
        F.sum("n").alias("size"), largest.alias("largest")
    )
    return join_lookup(
        members,
        checkpoint_and_count(buckets.where("size > largest.n")),
        "bucket",
        "node",
    )


def _find_nearest_pairs(
    members: DataFrame, similarity: SimilaritySettings, block_nodes: int
) -> SizedDataFrame:
    """Pair each node with its nearest neighbors by sketch distance, within one random block of each of its buckets."""
    tiled = members.withColumn(
        "tile", _hash_to_block(F.ceil(F.col("size") / block_nodes))
    )
    search_fn = partial(nearest_in_tile, similarity=similarity)
    pairs = _search_tiles(
        tiled, [], search_fn, ["node", "partner", "distance", "shingles"]
    )
    rank = F.dense_rank().over(
        Window.partitionBy("node").orderBy("distance", "partner")
    )
    nearest = checkpoint_and_count(
        pairs.withColumn("rank", rank)
        .where(F.col("rank") <= NEAREST_NEIGHBORS)
        .distinct()
    )
    log.info("%d pairs are nearest by their sketches", nearest.size)
    return nearest


def _find_remaining_edges(
    members: DataFrame, similarity: SimilaritySettings, block_nodes: int
) -> SizedDataFrame:
    """Find enough edges to complete all remaining component merges, using one tile per pair of blocks in a bucket.

    A bucket's largest component gets dedicated blocks that are never paired with each other, so its cost stays linear.
    """
    is_probe = F.col("component") != F.col("largest.component")
    n_probe_blocks, n_largest_blocks = (
        F.ceil(F.expr(size) / block_nodes) for size in ("size - largest.n", "largest.n")
    )
    block = F.when(is_probe, _hash_to_block(n_probe_blocks)).otherwise(
        n_probe_blocks + _hash_to_block(n_largest_blocks)
    )
    other_blocks = F.array_remove(
        F.sequence(
            F.lit(0),
            F.when(is_probe, n_probe_blocks + n_largest_blocks).otherwise(
                n_probe_blocks
            )
            - 1,
        ),
        block,
    )
    tile = F.explode(
        F.transform(other_blocks, lambda other: F.sort_array(F.array(block, other)))
    )
    tiled = members.withColumns({"seeks": is_probe, "tile": tile})
    search_fn = partial(links_in_tile, similarity=similarity)
    edges = checkpoint_and_count(
        _search_tiles(tiled, ["seeks", "text"], search_fn, ["a", "b"])
    )
    log.info("%d more links came from trying every remaining pair", edges.size)
    return edges


def _slot_count() -> Column:
    return F.expr(f"1 + n_shingles div {SHINGLES_PER_SLOT}")


def _hash_to_block(blocks: Column) -> Column:
    return F.pmod(F.xxhash64("node", "bucket"), blocks)


def _search_tiles(
    tiled: DataFrame,
    extra_columns: list[str],
    search_fn: Callable[[pa.StructArray], np.ndarray],
    columns: list[str],
) -> DataFrame:
    """Apply ``search_fn`` to each tile's members, including their ``extra_columns``. ``columns`` names the output."""

    def search_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in itertools.batched(batch["members"], TILES_PER_BATCH):
                yield pa.record_batch(
                    list(np.hstack([search_fn(tile.values) for tile in chunk])),
                    names=columns,
                )

    member = F.struct(
        "node", "component", "n_shingles", "n_shared", "sketch", *extra_columns
    ).alias("member")
    tiles = repartition_by_keys(
        tiled.select("bucket", "tile", member), "bucket", "tile"
    ).groupBy("bucket", "tile")
    tile_members = tiles.agg(
        F.sort_array(F.collect_list("member")).alias("members")
    ).select("members")
    return tile_members.mapInArrow(
        search_batches, ", ".join(f"{name} BIGINT" for name in columns)
    )


def _verify_candidate_pairs(
    pairs: SizedDataFrame, texts: DataFrame, similarity: SimilaritySettings
) -> SizedDataFrame:
    """Return the candidate pairs that meet the similarity threshold.

    Pairs are hashed into cells of bounded work, and each text is sent to a given cell at most once.
    """
    endpoints = pairs.rows.select(
        F.least("node", "partner").alias("a"), F.greatest("node", "partner").alias("b")
    )
    if not pairs.size:
        return SizedDataFrame(endpoints, 0)
    total_shingles = pairs.rows.select(F.sum("shingles")).first()[0]
    n_cells = max(
        CELLS_PER_PARTITION * get_shuffle_partitions(texts.sparkSession),
        math.ceil(total_shingles / SHINGLES_PER_CELL),
    )
    cell = F.pmod(F.xxhash64("a", "b"), F.lit(n_cells))
    cell_pairs = repartition_by_keys(
        endpoints.withColumn("cell", cell), "cell"
    ).distinct()
    cell_nodes = endpoints.select(
        cell.alias("place"), F.explode(F.array("a", "b")).alias("node")
    ).distinct()
    cell_texts = repartition_by_keys(
        texts.join(SizedDataFrame(cell_nodes, 2 * pairs.size).for_join, "node"), "place"
    )
    cogrouped = cell_pairs.groupBy("cell").cogroup(cell_texts.groupBy("place"))
    return checkpoint_and_count(
        cogrouped.applyInArrow(
            lambda pair_table, text_table: verify_pairs(
                pair_table, text_table, similarity
            ),
            "a BIGINT, b BIGINT",
        )
    )


def _filter_by_shared_shingles(
    nodes: DataFrame, texts: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return the nodes in ``texts`` that share enough shingles to possibly match, with ``text`` and ``n_shared``.

    This exact bound prunes the large buckets formed by documents that only have a passage in common.
    """

    @F.arrow_udf("ARRAY<BIGINT>")
    def shingles_udf(text_batch: pa.Array) -> pa.Array:
        shingle_sets = (
            shingle_set(text.as_py(), similarity).view(np.int64) for text in text_batch
        )
        return pa.array(list(shingle_sets), pa.list_(pa.int64()))

    node_shingles = texts.select(
        "node", F.explode(shingles_udf(F.col("text").cast("binary"))).alias("shingle")
    )
    shingle_counts = node_shingles.groupBy("shingle").agg(
        F.count("*").alias("n"), F.min("node").alias("node")
    )
    unshared_counts = (
        shingle_counts.where("n = 1").groupBy("node").agg(F.count("*").alias("own"))
    )
    joined = nodes.join(texts, "node").join(unshared_counts, "node", "left")
    with_shared_counts = joined.withColumn(
        "n_shared", F.expr("n_shingles - nvl(own, 0)")
    ).drop("own")
    return with_shared_counts.where(
        100 * F.col("n_shared") >= similarity.percent * F.col("n_shingles")
    )
