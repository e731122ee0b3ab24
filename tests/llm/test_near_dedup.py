import itertools
import logging
import random
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.building import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_text,
    collect_sorted_tuples,
    with_clashing_columns,
)
from tidewick.llm import near_dedup
from tidewick.llm.components import merge_components
from tidewick.llm.kernels.minhash import SimilaritySettings, signature
from tidewick.llm.near_dedup import find_near_duplicates
from tidewick.workspace import MAX_BROADCAST_ROWS_CONF, checkpoint_and_count

COLUMNS = "doc_id", "n_shingles", "component_id", "kept"


def brute_force_near_dedup(rows) -> list[tuple]:
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0]))
    tokenized = [(text or "").encode().lower().split() for _, text in rows]
    shingles = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}
        for words in tokenized
    ]
    roots = list(range(len(rows)))
    for (i, a), (j, b) in itertools.combinations(enumerate(shingles), 2):
        if a and roots[i] != roots[j] and 175 * len(a & b) >= 75 * (len(a) + len(b)):
            roots = [
                min(roots[i], roots[j]) if root in (roots[i], roots[j]) else root
                for root in roots
            ]
    return sort_rows(
        (rows[i][0], len(shingles[i]), rows[roots[i]][0], roots[i] == i)
        for i in range(len(rows))
    )


def window(prefix: str, start: int, stop: int) -> str:
    return " ".join(f"{prefix}{number}" for number in range(start, stop))


def make_adversarial_texts() -> list[str]:
    """Generate texts whose matches are at the similarity threshold, transitive, or masked by closer duplicates."""
    return [
        *(window("on", 0, stop) for stop in (34, 44)),
        *(window("under", 0, stop) for stop in (303, 404)),
        *(window("chain", start, start + 100) for start in range(0, 200, 10)),
        *(
            f"{window('clique', start, start + 200)} own{start}-{i}"
            for start in (0, 27, 56)
            for i in range(12)
        ),
        *(f"{window('passage', 0, 80)} {generate_text(i, 8 + i)}" for i in range(40)),
        *("Few Words", "few\twords ", "few words more", "Élan vital", "élan vital"),
    ]


@pytest.mark.parametrize("block_nodes, max_broadcast_rows", [(256, 10_000), (4, 0)])
def test_matches_brute_force_on_adversarial_and_edge_case_rows(
    spark, configure, block_nodes, max_broadcast_rows
):
    configure(MAX_BROADCAST_ROWS_CONF, max_broadcast_rows)
    texts = make_adversarial_texts()
    rows = [
        *EDGE_CASE_ROWS,
        (None, texts[0]),
        *zip(random.Random(0).sample(range(100, 999), len(texts)), texts),
    ]
    result_df = find_near_duplicates(
        with_clashing_columns(documents(spark, rows)), block_nodes=block_nodes
    )
    assert collect_sorted_tuples(result_df, *COLUMNS) == brute_force_near_dedup(rows)


def test_large_groups_require_few_comparisons_per_member(spark, caplog):
    duplicates = [window("copy", 0, 60)] * 1000
    near_duplicates = [f"{window('near', 0, 60)} own{i}" for i in range(1000)]
    partial_overlaps = [
        f"{window('quote', 0, 60)} {window(f'own{i}-', 0, 20)}" for i in range(1000)
    ]
    with caplog.at_level(logging.INFO, "tidewick.llm.near_dedup"):
        result_df = find_near_duplicates(
            documents(spark, enumerate(duplicates + near_duplicates + partial_overlaps))
        )
    assert sorted(collect_sorted_tuples(result_df.filter("kept"), "doc_id")) == [
        (i,) for i in (0, 1000, *range(2000, 3000))
    ]
    assert sum(record.args[0] for record in caplog.records) <= 4 * 2000


def test_rescans_only_components_that_share_a_bucket(spark, monkeypatch):
    near_duplicates = [f"{window('near', 0, 60)} own{i}" for i in range(4)]
    partial_overlaps = [
        f"{window('quote', 0, 60)} {window(f'own{i}-', 0, 12)}" for i in range(2)
    ]
    monkeypatch.setattr(
        near_dedup, "_open_members", Mock(wraps=near_dedup._open_members)
    )
    result_df = find_near_duplicates(
        documents(spark, enumerate(near_duplicates + partial_overlaps))
    )
    assert collect_sorted_tuples(result_df.filter("kept"), "doc_id") == [
        (0,),
        (4,),
        (5,),
    ]
    assert {
        call.args[0].count() for call in near_dedup._open_members.call_args_list
    } == {len(partial_overlaps)}


def test_lsh_bands_and_sketches_accept_threshold_pairs_and_reject_dissimilar_pairs():
    settings = SimilaritySettings()

    def compare_signatures(prefix: str, n_shared: int) -> tuple[bool, int]:
        a, b = (
            signature(window(prefix, 0, size + 4).encode(), settings)
            for size in (n_shared, 200)
        )
        hamming_distance = (
            int.from_bytes(a["sketch"]) ^ int.from_bytes(b["sketch"])
        ).bit_count()
        return any(a["buckets"] == b["buckets"]), hamming_distance

    bucket_matches, distances = zip(
        *(compare_signatures(f"t{i}-", 150) for i in range(500))
    )
    assert all(bucket_matches) and max(distances) <= settings.max_distance
    bits = settings.sketch_bits
    estimates = 1 + bits / (4 * settings.samples) * np.log(
        1 - 2 * np.array(distances) / bits
    )
    assert (
        estimates.mean() == pytest.approx(0.75, abs=0.005) and estimates.std() < 0.026
    )
    assert (
        min(compare_signatures(f"t{i}-", 90)[1] for i in range(100))
        > settings.max_distance
    )


def test_path_and_star_graphs_each_merge_into_one_component(spark):
    path_edges = spark.range(150).select(
        F.col("id").alias("a"), (F.col("id") + 1).alias("b")
    )
    star_edges = spark.range(201, 400).select(F.lit(200).cast("long"), "id")
    nodes = spark.range(400).selectExpr("id AS node", "id AS component")
    sizes_df = (
        merge_components(
            checkpoint_and_count(nodes),
            checkpoint_and_count(path_edges.union(star_edges)),
        )
        .rows.groupBy("component")
        .count()
    )
    assert sorted(collect_sorted_tuples(sizes_df, "count")) == [(1,)] * 49 + [
        (151,),
        (200,),
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []
