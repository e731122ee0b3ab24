"""Exact deduplication against a persistent index of previously seen texts.

The index is a Parquet table bucketed and sorted by digest. Incoming data is repartitioned to match its buckets for a
sort-merge anti-join, and unmatched rows are appended, so the index itself is never shuffled or rewritten.
"""

import hashlib
import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewick.llm.expressions import null_to_empty
from tidewick.operators.skew import hash_salt, salted_join
from tidewick.sources.files import count_glob_matches, create_text_atomically, read_text
from tidewick.workspace import checkpoint_df, get_shuffle_partitions

LAYOUT_FILE = "_layout.json"


def text_digest(text: Column | str) -> Column:
    """Return the text's SHA-256 after collapsing ASCII whitespace runs to one space. Null is treated as empty."""
    return F.unhex(
        F.sha2(F.regexp_replace(null_to_empty(text), r"[ \t-\r]{2,}|[\t-\r]", " "), 256)
    )


@dataclass(frozen=True)
class DigestIndex:
    """Maps each distinct text's ``digest`` to ``keep_id``, its retained document. Supports one writer at a time."""

    spark: SparkSession
    table: str
    buckets: int

    @classmethod
    def open(
        cls, spark: SparkSession, path: str, buckets: int | None = None
    ) -> "DigestIndex":
        """Open or create the index at ``path`` from any session. The number of ``buckets`` is fixed at creation.

        The bucket count limits join parallelism and defaults to the session's number of shuffle partitions.
        """
        if not count_glob_matches(spark, path, LAYOUT_FILE):
            create_text_atomically(
                spark,
                f"{path}/{LAYOUT_FILE}",
                json.dumps({"buckets": buckets or get_shuffle_partitions(spark)}),
            )
        buckets = int(json.loads(read_text(spark, f"{path}/{LAYOUT_FILE}"))["buckets"])
        table = f"digest_index_{hashlib.sha256(path.encode()).hexdigest()[:16]}"
        location = path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} (digest BINARY, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{location}'"
        )
        spark.catalog.refreshTable(table)
        return cls(spark, table, buckets)

    def entries(self) -> DataFrame:
        return self.spark.table(self.table)

    def join(self, df: DataFrame, how: str) -> DataFrame:
        """Join ``df``, which has one row per ``digest``, to the index using a bucketed sort-merge join."""
        return df.repartition(self.buckets, "digest").join(
            self.entries().hint("merge"), "digest", how
        )

    def add(self, df: DataFrame) -> None:
        """Idempotently append ``(digest, keep_id)`` rows not yet in the index. Input digests must be distinct."""
        # Checkpoint so that Spark does not push the anti-join below the aggregation that deduplicates the texts.
        self.join(
            checkpoint_df(df.select("digest", "keep_id")), "left_anti"
        ).write.insertInto(self.table)


def deduplicate(docs: DataFrame, index: DigestIndex, waves: int = 1) -> DataFrame:
    """Add the texts to ``index`` and return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` per row.

    An already indexed text keeps its existing document; for a new text, the smallest ``doc_id`` is kept. A load can be
    committed in ``waves`` batches of ascending ids, so an interruption loses at most one batch. Neither batching nor
    rerunning changes the result. ``group_size`` is the number of rows in ``docs`` with the same text.

    Null and empty texts are equal. A null id is kept only if its text has no non-null id. Exactly one of any identical
    rows is kept. Other columns are ignored, and empty input gives an empty result.
    """
    key_cols = F.col("doc_id").cast("long"), text_digest("text").alias("digest")
    hashed_docs = checkpoint_df(
        docs.select(*key_cols, F.monotonically_increasing_id().alias("row"))
    )
    for batch in _split_by_id_range(hashed_docs, waves):
        index.add(batch.groupBy("digest").agg(F.min("doc_id").alias("keep_id")))

    first_row = F.coalesce(F.min_by("row", "doc_id"), F.min("row")).alias("first_row")
    groups = index.join(
        hashed_docs.groupBy("digest").agg(F.count("*").alias("group_size"), first_row),
        "inner",
    )
    is_kept = (F.col("row") == F.col("first_row")) & F.col("doc_id").eqNullSafe(
        F.col("keep_id")
    )
    joined = salted_join(hashed_docs, groups, ["digest"], hash_salt(hashed_docs, "row"))
    return joined.select(
        "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "digest"
    )


def _split_by_id_range(df: DataFrame, waves: int) -> list[DataFrame]:
    """Split ``df`` into ``waves`` batches of roughly equal size by ``doc_id`` range, with nulls last."""
    bounds = (
        df.approxQuantile("doc_id", [i / waves for i in range(1, waves)], 0.01)
        if waves > 1
        else []
    )
    batch_index = sum(
        (F.when(F.col("doc_id") <= bound, 0).otherwise(1) for bound in bounds), F.lit(0)
    )
    return [df.filter(batch_index == i) for i in range(len(bounds) + 1)]
