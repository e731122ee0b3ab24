"""Assign rows to shards by weighted rendezvous hashing over a tree of regions, racks and shards.

At each level, every child gets a score (a "straw") from a hash of the row's key, scaled by the child's weight, and the
highest score is selected (Weil et al., CRUSH, 2006). A score depends only on the key and the child's path and weight.
Changing one node therefore moves rows only between that node and its siblings, leaving the rest of the tree unaffected.
"""

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewick.columns import quoted
from tidewick.llm.expressions import unused_column_name
from tidewick.sources.commits import publish
from tidewick.workspace import get_shuffle_partitions

# Slots are numbered in this many stripes per shuffle partition, so that the stripes hash evenly across tasks.
STRIPES_PER_PARTITION = 16


@dataclass(frozen=True)
class Shard:
    """A leaf of the tree. Its share of its rack's rows is proportional to ``weight``."""

    number: int
    weight: float = 1.0

    def __post_init__(self) -> None:
        if self.number < 0:
            raise ValueError("shards are numbered from 0")

    @property
    def name(self) -> str:
        return str(self.number)


@dataclass(frozen=True)
class Branch:
    """A rack, a region or the root. Its share of its parent's rows is proportional to ``weight``; 0 drains it."""

    name: str
    children: "tuple[Branch, ...] | tuple[Shard, ...]"
    weight: float = 1.0

    def __post_init__(self) -> None:
        weights = [child.weight for child in self.children]
        if not all(0 <= weight < math.inf for weight in weights) or not any(weights):
            raise ValueError(
                f"the weights below {self.name} must be finite, not negative and not all 0"
            )
        shard_ids = list(self.shard_numbers())
        if len({child.name for child in self.children}) < len(weights) or len(
            set(shard_ids)
        ) < len(shard_ids):
            raise ValueError(f"a name or shard number is used twice below {self.name}")

    def shard_numbers(self) -> Iterator[int]:
        for child in self.children:
            yield from (
                [child.number] if isinstance(child, Shard) else child.shard_numbers()
            )


def build_balanced_tree(
    n_shards: int, n_regions: int = 2, racks_per_region: int = 4
) -> Branch:
    """Build a tree with shards 0 to ``n_shards - 1`` assigned round-robin to equally weighted racks and regions.

    Adding a shard changes no ancestor's weight, so at any shard count rows move only to the new shard. The shards are
    evenly loaded whenever the shard count is a multiple of the rack count.
    """
    n_racks = n_regions * racks_per_region

    def build_rack(rack_id: int) -> Branch:
        return Branch(
            f"rack-{rack_id}",
            tuple(Shard(shard_id) for shard_id in range(rack_id, n_shards, n_racks)),
        )

    def build_region(region_id: int) -> Branch:
        return Branch(
            f"region-{region_id}",
            tuple(map(build_rack, range(region_id, min(n_shards, n_racks), n_regions))),
        )

    return Branch("root", tuple(map(build_region, range(min(n_shards, n_regions)))))


def with_shard(
    df: DataFrame, tree: Branch, key: str = "doc_id", output: str = "shard"
) -> DataFrame:
    """Add each row's shard number without a shuffle. Scores are computed only along the row's path in the tree.

    Assignment depends only on the key and the tree: rows with equal keys share a shard, and null is an ordinary key.
    """
    # Track each row's current node: a negative id while at a branch, and finally its shard number.
    node_col = unused_column_name(df, f"{output.lower()}_position")
    branch_ids = itertools.count(-2, -1)
    sharded = df.withColumn(node_col, F.lit(-1))
    level = {-1: (tree.name, tree)}
    while level:
        selections, next_level = [], {}
        for node_id, (path, branch) in level.items():
            children = {
                child.number if isinstance(child, Shard) else next(branch_ids): (
                    f"{path}/{child.name}",
                    child,
                )
                for child in branch.children
            }
            selections.append(
                F.when(F.col(node_col) == node_id, _straw2_select(key, children))
            )
            next_level |= children
        sharded = sharded.withColumn(node_col, F.coalesce(*selections, node_col))
        level = {
            node_id: (path, node)
            for node_id, (path, node) in next_level.items()
            if isinstance(node, Branch)
        }
    return sharded.withColumn(output, F.col(node_col)).drop(node_col)


def with_slot(sharded: DataFrame, tree: Branch, order: str = "doc_id") -> DataFrame:
    """Add ``slot``, a contiguous zero-based row number within each ``shard``, ordered by a hash of ``order``.

    No task processes a whole shard, even under heavy key skew: shards are split into stripes, which are numbered
    independently and then offset by the total size of the preceding stripes. Rows that tie on ``order``, including
    nulls, get consecutive slots. Empty input gives an empty result.
    """
    stripe_col = unused_column_name(sharded, "stripe")
    offset_col = unused_column_name(sharded, "shift")
    n_stripes = math.ceil(
        STRIPES_PER_PARTITION
        * get_shuffle_partitions(sharded.sparkSession)
        / len([*tree.shard_numbers()])
    )
    # Stripes are hash ranges, so the slots do not depend on the number of stripes.
    order_hash = F.shiftrightunsigned(F.xxhash64(order), 32)
    striped = sharded.withColumn(stripe_col, F.shiftright(order_hash * n_stripes, 32))
    stripe_sizes = striped.groupBy("shard", stripe_col).count()
    stripe_offset = F.sum("count").over(
        Window.partitionBy("shard").orderBy(stripe_col)
    ) - F.col("count")
    # Safe to broadcast: one row per stripe, regardless of input size.
    offsets = F.broadcast(
        stripe_sizes.select("shard", stripe_col, stripe_offset.alias(offset_col))
    )
    index_in_stripe = (
        F.row_number().over(
            Window.partitionBy("shard", stripe_col).orderBy(order_hash, order)
        )
        - 1
    )
    with_slots = striped.join(offsets, ["shard", stripe_col]).withColumn(
        "slot", F.col(offset_col) + index_in_stripe
    )
    return with_slots.select(
        *(quoted(name) for name in sharded.columns if name.lower() != "slot"), "slot"
    )


def write_shards(
    df: DataFrame, tree: Branch, output_dir: str, key: str = "doc_id"
) -> str:
    """Publish the rows with their slots as Parquet partitioned by shard, and return the run's directory."""
    with publish(df.sparkSession, output_dir, "shards") as run_dir:
        with_slots = with_slot(with_shard(df, tree, key), tree)
        with_slots.sortWithinPartitions("shard", "slot").write.partitionBy(
            "shard"
        ).parquet(run_dir)
    return run_dir


def _straw2_select(key: str, children: dict[int, tuple[str, Branch | Shard]]) -> Column:
    """Return the id of the child with the highest ``log(uniform) / weight``, which selects in proportion to weight."""

    def build_score_expr(node_id: int, path: str, weight: float) -> str:
        hash_expr = f"xxhash64(cast({quoted(key)} AS STRING), X'{path.encode().hex()}')"
        return f"struct(ln((shiftrightunsigned({hash_expr}, 11) + 1) / {2**53}D) / {weight}D AS length, {node_id} AS child)"

    score_exprs = (
        build_score_expr(node_id, path, child.weight)
        for node_id, (path, child) in children.items()
        if child.weight
    )
    return F.expr(f"array_max(array({', '.join(score_exprs)})).child")
