import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.building import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_text,
    collect_sorted_tuples,
    with_clashing_columns,
)
from tidewick.llm.kernels.line_runs import find_repeated_occurrences
from tidewick.llm.line_dedup import build_keep_bitmaps, remove_repeated_lines
from tidewick.workspace import MAX_BROADCAST_ROWS_CONF

NOTICE = "All rights are reserved."


def brute_force_line_dedup(rows) -> list[tuple]:
    def normalize(line: str) -> str:
        return line.encode().strip().lower().decode()

    ids_by_line = {}
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            ids_by_line.setdefault(normalize(line), set()).add(
                -(2**64) if doc_id is None else doc_id
            )
    keep_id_by_line = {
        line: max(ids)
        for line, ids in ids_by_line.items()
        if len(line) >= 20 and len(ids) >= 3
    }

    def deduplicate_lines(doc_id, text) -> tuple:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if keep_id_by_line.get(normalize(line), doc_id) == doc_id
        ]
        return (
            doc_id,
            text and "\n".join(retained_lines),
            len(lines),
            len(lines) - len(retained_lines),
        )

    return sort_rows(deduplicate_lines(*row) for row in rows)


@pytest.mark.parametrize("max_broadcast_rows", [0, 10_000])
def test_matches_brute_force_on_edge_cases_and_hot_key(
    spark, configure, max_broadcast_rows
):
    configure(MAX_BROADCAST_ROWS_CONF, max_broadcast_rows)
    rng = random.Random(0)
    line_pool = [
        *(generate_text(seed, 6) for seed in range(400)),
        "é" * 19,
        "é" * 20,
        "É" * 20,
        "",
    ] + ["short"] * 9
    variants = [NOTICE, NOTICE.upper(), f" \t{NOTICE}\r"]
    rows = [
        (
            100 + i,
            "\n".join([*rng.choices(line_pool, k=3), *rng.choices(variants, k=2)]),
        )
        for i in range(300)
    ]
    rows += [
        *EDGE_CASE_ROWS,
        rows[0],
        rows[-1],
        (None, NOTICE),
        (100, f"other\n{NOTICE}"),
        (60, f"{NOTICE}\nx\n" * 2000),
    ]
    deduped_df = remove_repeated_lines(
        with_clashing_columns(documents(spark, rows))
    ).filter("keep_runs = document")
    assert collect_sorted_tuples(
        deduped_df, "doc_id", "text", "n_lines", "n_dropped"
    ) == brute_force_line_dedup(rows)


def test_bitmaps_encode_retained_line_runs_for_changed_documents_only(spark):
    rows = [
        (1, f"a\nb\n{NOTICE}\n{NOTICE}\nc"),
        (2, NOTICE),
        (3, f"{NOTICE}\n{NOTICE}"),
        (4, "alone"),
    ]
    bitmaps = {
        row.document.doc_id: row.keep_runs
        for row in build_keep_bitmaps(documents(spark, rows)).collect()
    }
    assert bitmaps == {1: [(0, 2), (4, 1)], 2: []}


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.sampled_from([b"a", b"b", b"c"]), st.integers(0, 4)), min_size=1
    ),
    st.integers(1, 5),
)
def test_scan_is_independent_of_batch_boundaries(pairs, batch_size):
    pairs.sort(key=lambda pair: (pair[0], -pair[1]))
    hashes, ids = zip(*pairs)
    batches = pa.table(
        {"line_hash": hashes, "doc_id": ids, "position": range(len(pairs))}
    ).to_batches(batch_size)
    actual = {
        position
        for batch in find_repeated_occurrences(batches, 3, {})
        for position in batch["position"].to_pylist()
    }
    ids_by_line = {
        line: {doc for other, doc in pairs if other == line} for line in hashes
    }
    assert actual == {
        i
        for i, (line, doc) in enumerate(pairs)
        if len(ids_by_line[line]) >= 3 and doc < max(ids_by_line[line])
    }


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(documents(spark, [])).collect() == []
