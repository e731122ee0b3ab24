import hashlib
import re

import pyarrow.parquet as pq
import pytest

from tests.llm.building import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    collect_sorted_tuples,
    with_clashing_columns,
)
from tidewick.llm.exact_dedup import DigestIndex, deduplicate, text_digest

COLUMNS = "doc_id", "keep_id", "group_size", "kept"


def brute_force_exact_dedup(rows) -> list[tuple]:
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(
            hashlib.sha256(re.sub(r"[ \t-\r]+", " ", text or "").encode()).digest(), []
        ).append(doc_id)
    ranked = {
        digest: sorted(ids, key=lambda i: (i is None, i))
        for digest, ids in groups.items()
    }
    return sort_rows(
        (i, ids[0], len(ids), n == 0, digest)
        for digest, ids in ranked.items()
        for n, i in enumerate(ids)
    )


@pytest.mark.parametrize("waves", [1, 3])
def test_matches_brute_force_on_edge_cases_and_hot_key(spark, tmp_path, waves):
    rows = [
        *EDGE_CASE_ROWS,
        (None, "a b"),
        (-4, "A b"),
        *((900 - i, "a" + " \t\n"[i % 3 :] + "b") for i in range(300)),
    ]
    index = DigestIndex.open(spark, str(tmp_path / "it's here"), buckets=3)
    result_df = deduplicate(with_clashing_columns(documents(spark, rows)), index, waves)
    assert collect_sorted_tuples(
        result_df, *COLUMNS, "digest"
    ) == brute_force_exact_dedup(rows)


def test_index_persists_after_drop_table_and_loads_are_idempotent(spark, tmp_path):
    index = DigestIndex.open(spark, str(tmp_path), buckets=2)
    deduplicate(documents(spark, [(10 + i, f"text {i}") for i in range(20)]), index)
    spark.sql(f"DROP TABLE {index.table}")

    reopened = DigestIndex.open(spark, str(tmp_path), buckets=7)
    incremental_df = documents(spark, [(1, "text  3"), (3, "new"), (2, "new")])
    for _ in range(2):
        result_df = deduplicate(incremental_df, reopened)
        assert collect_sorted_tuples(result_df, *COLUMNS) == [
            (1, 13, 1, False),
            (2, 2, 2, True),
            (3, 2, 2, False),
        ]
        assert (reopened.buckets, reopened.entries().count()) == (2, 21)
    for file in tmp_path.glob("*.parquet"):
        digests = pq.read_table(file)["digest"].to_pylist()
        assert digests == sorted(digests)


def test_anti_join_shuffles_only_new_data(spark, tmp_path, capsys):
    digests_df = (
        spark.range(5)
        .selectExpr("string(id) AS text")
        .select(text_digest("text").alias("digest"))
    )
    DigestIndex.open(spark, str(tmp_path), buckets=5).join(
        digests_df, "left_anti"
    ).explain()
    plan = capsys.readouterr().out
    assert re.search("SortMergeJoin.*LeftAnti", plan) and "Bucketed: true" in plan
    assert plan.count("Exchange") == 1


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        deduplicate(
            documents(spark, []), DigestIndex.open(spark, str(tmp_path)), waves=2
        ).collect()
        == []
    )
