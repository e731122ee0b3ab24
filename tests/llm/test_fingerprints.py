import pytest
from xxhash import xxh64_digest

from tests.llm.building import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    documents,
    with_clashing_columns,
)
from tidewick.llm.fingerprints import (
    NUM_HASHES,
    DEFAULT_WIDTH,
    diff_sketches,
    sketch_from_string,
    with_changes,
    with_fingerprint,
)

SPARK_HASH_SEED = 42


def digests(text: str | None) -> set[int]:
    paragraphs = filter(
        None, (line.strip() for line in (text or "").encode().split(b"\n"))
    )
    return {
        int.from_bytes(xxh64_digest(paragraph, SPARK_HASH_SEED), signed=True)
        for paragraph in paragraphs
    }


def numbered(start: int, stop: int) -> str:
    return "\n".join(f"paragraph {number}" for number in range(start, stop))


@pytest.mark.parametrize("width", [1, DEFAULT_WIDTH])
def test_peeling_recovers_changed_paragraphs_and_retries_on_decode_failure(
    spark, width
):
    pairs = [
        *zip(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[1:]),
        (None, None),
        ("a\nb\na\n\n", " b\r\na"),
    ]
    pairs += [
        (numbered(0, 1500), numbered(shift, 1500 + shift))
        for shift in (0, 1, 20, 400, 1500)
    ]
    versions_df = with_clashing_columns(
        spark.createDataFrame(pairs, "old STRING, new STRING")
    )
    rows = with_changes(versions_df, "old", "new", width).collect()
    assert len(rows) == len(pairs)
    for row in rows:
        old, new = digests(row.old), digests(row.new)
        assert (row.removed, row.added, row.result) == (
            sorted(old - new),
            sorted(new - old),
            "mine",
        )
        assert row.likeness == pytest.approx(
            len(old & new) / len(old | new) if old | new else 1
        )
        assert NUM_HASHES * row.width >= len(old ^ new) and (
            row.width == width or old != new
        )


def test_recovers_small_diff_of_long_text_from_stored_fingerprints(spark):
    old = numbered(0, 20_000)
    new = numbered(3, 20_002)
    stored_rows = (
        with_fingerprint(documents(spark, [(0, old), (1, new)]))
        .orderBy("doc_id")
        .collect()
    )
    assert all(
        row.fingerprint.count(",") < NUM_HASHES * DEFAULT_WIDTH for row in stored_rows
    )
    pair_df = spark.createDataFrame(
        [[row.fingerprint for row in stored_rows]], ["old", "new"]
    )
    [diff] = pair_df.select(
        diff_sketches(sketch_from_string("old"), sketch_from_string("new")).alias(
            "found"
        )
    ).first()
    assert diff.cells == []
    assert (set(diff.removed), set(diff.added)) == (
        digests(numbered(0, 3)),
        digests(numbered(20_000, 20_002)),
    )


def test_edge_case_fingerprints_match_iff_paragraphs_match(spark):
    rows = with_fingerprint(
        with_clashing_columns(documents(spark, EDGE_CASE_ROWS))
    ).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert all(
        (a.fingerprint == b.fingerprint) == (digests(a.text) == digests(b.text))
        for a in rows
        for b in rows
    )
    assert {row.fingerprint for row in rows if not row.text} == {f"{DEFAULT_WIDTH};"}
    assert with_fingerprint(documents(spark, [])).collect() == []
