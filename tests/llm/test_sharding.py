from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tests.llm.building import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    collect_sorted_tuples,
    with_clashing_columns,
)
from tidewick.llm.sharding import (
    Branch,
    Shard,
    build_balanced_tree,
    with_shard,
    with_slot,
    write_shards,
)

ROWS = 40_000


def count_shard_moves(spark, old_tree: Branch, new_tree: Branch) -> Counter:
    assigned_df = with_shard(
        with_shard(spark.range(ROWS).toDF("doc_id"), old_tree), new_tree, output="after"
    )
    return Counter(
        {
            (row.shard, row.after): row["count"]
            for row in assigned_df.groupBy("shard", "after").count().collect()
        }
    )


def test_shard_share_is_product_of_normalized_path_weights(spark):
    tree = Branch(
        "root",
        (
            Branch("big", (Shard(0, 2), Shard(1), Shard(2, 0)), 3),
            Branch("small", (Shard(3),)),
        ),
    )
    shares = {
        shard: count / ROWS
        for (shard, _), count in count_shard_moves(spark, tree, tree).items()
    }
    assert shares == pytest.approx({0: 1 / 2, 1: 1 / 4, 3: 1 / 4}, abs=0.01)


@pytest.mark.parametrize("shards", [1, 5, 13, 40])
def test_adding_shard_moves_rows_only_to_new_shard(spark, shards):
    moves = count_shard_moves(
        spark, build_balanced_tree(shards), build_balanced_tree(shards + 1)
    )
    assert {after for before, after in moves if before != after} == {shards}
    assert {before for before, _ in moves} == set(range(shards))


def test_increasing_rack_weight_rebalances_only_within_region(spark):
    tree = build_balanced_tree(16)
    region, other_region = tree.children
    rack, *other_racks = region.children
    reweighted_tree = replace(
        tree,
        children=(
            replace(region, children=(replace(rack, weight=3), *other_racks)),
            other_region,
        ),
    )
    moves = {
        pair: count
        for pair, count in count_shard_moves(spark, tree, reweighted_tree).items()
        if pair[0] != pair[1]
    }
    assert {after for _, after in moves} == set(rack.shard_numbers())
    assert {before for before, _ in moves} == set(region.shard_numbers()) - set(
        rack.shard_numbers()
    )
    assert sum(moves.values()) / ROWS == pytest.approx((3 / 6 - 1 / 4) / 2, abs=0.01)


def test_slot_assignment_distributes_hot_key_and_is_independent_of_partitioning(
    spark, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    tree = build_balanced_tree(4)
    skewed_df = spark.range(3000).select(
        F.col("id").alias("doc_id"), F.greatest("id", F.lit(2000)).alias("source")
    )
    slots_df = with_slot(with_shard(skewed_df, tree, key="source"), tree)
    assert (
        slots_df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 1000
    )
    repartitioned_slots_df = with_slot(
        with_shard(skewed_df.repartition(5), tree, key="source"),
        build_balanced_tree(40),
    )
    assert collect_sorted_tuples(slots_df, "doc_id", "slot") == collect_sorted_tuples(
        repartitioned_slots_df, "doc_id", "slot"
    )


def test_writes_edge_case_rows_with_contiguous_slots(spark, tmp_path):
    written_df = spark.read.parquet(
        write_shards(
            with_clashing_columns(documents(spark, EDGE_CASE_ROWS)),
            build_balanced_tree(3),
            str(tmp_path),
        )
    )
    assert collect_sorted_tuples(
        written_df, "doc_id", "text", "stripe", "`a.b`"
    ) == sort_rows((*row, "mine", "mine") for row in EDGE_CASE_ROWS)
    shard_slots = collect_sorted_tuples(written_df, "shard", "slot")
    shard_sizes = Counter(shard for shard, _ in shard_slots)
    assert sorted(shard_slots) == [
        (shard, slot)
        for shard in sorted(shard_sizes)
        for slot in range(shard_sizes[shard])
    ]
    assert written_df.filter("doc_id = 50").select("shard").distinct().count() == 1


def test_empty_input_returns_no_rows(spark):
    assert (
        with_slot(
            with_shard(documents(spark, []), build_balanced_tree(2)),
            build_balanced_tree(2),
        ).collect()
        == []
    )


@pytest.mark.parametrize(
    "children", [(), (Shard(0, 0),), (Shard(0), Shard(0)), (Shard(0, -1), Shard(1))]
)
def test_rejects_invalid_trees(children):
    with pytest.raises(ValueError):
        Branch("root", children)
