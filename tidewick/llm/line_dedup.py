"""Remove boilerplate lines that repeat across documents, such as menus, notices and licence lines.

Line hashes are range-partitioned and sorted by hash, document and position. One streaming pass then finds the
occurrences outside each hash's first document. The result is a run-length encoded bitmap per document, so the search
never shuffles any text.
"""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewick.llm.expressions import (
    WHITE_SPACE,
    document_key,
    let,
    null_to_empty,
    unused_column_name,
    with_struct_fields,
)
from tidewick.llm.kernels.line_runs import find_repeated_occurrences
from tidewick.workspace import (
    checkpoint_and_count,
    checkpoint_df,
    get_shuffle_partitions,
)

MIN_CHARS = 20
MIN_DOCUMENTS = 3


def remove_repeated_lines(
    docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Remove repeated lines from each row's ``text``, and add ``n_lines`` (the original count) and ``n_dropped``."""
    return apply_keep_bitmaps(docs, build_keep_bitmaps(docs, min_chars, min_documents))


def build_keep_bitmaps(
    docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Return ``keep_runs``, the start and length of each run of kept lines, for every ``document`` with lines to drop.

    Lines are split on line feeds and compared after trimming ASCII whitespace and lowercasing A-Z. A line of at least
    ``min_chars`` characters that occurs in at least ``min_documents`` documents is kept only in the document with the
    largest ``doc_id``, which keeps all its occurrences.

    Rows that share an id, such as duplicate rows, count as one document. Null counts as a separate id that sorts below
    all others. Null and empty texts are unaffected. Other columns are ignored, and empty input gives an empty result.
    """
    sort_keys = "line_hash", F.desc_nulls_last("doc_id"), "position"
    occurrences = checkpoint_df(_line_occurrences(docs, min_chars))
    # Include the document in the partition key to avoid skew: a very frequent line can span many tasks.
    partitioned = occurrences.repartitionByRange(
        get_shuffle_partitions(docs.sparkSession), *sort_keys, "row"
    ).drop("row")
    partitioned = checkpoint_df(partitioned.sortWithinPartitions(*sort_keys))
    boundary_doc_ids = _first_documents_at_boundaries(partitioned, min_documents)
    duplicates = partitioned.mapInArrow(
        lambda batches: find_repeated_occurrences(
            batches, min_documents, boundary_doc_ids
        ),
        partitioned.drop("line_hash").schema,
    )
    dropped = duplicates.groupBy("doc_id", "text_hash", "n_lines").agg(
        F.sort_array(F.collect_set("position")).alias("at")
    )
    keep_runs = _build_keep_runs(F.col("at"), F.col("n_lines"))
    return dropped.select(
        F.struct("doc_id", "text_hash").alias("document"), keep_runs.alias("keep_runs")
    )


def apply_keep_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Filter each ``text`` to the lines that its bitmap keeps, and add ``n_lines`` and ``n_dropped``.

    Rows without a bitmap keep their text, including null text, which counts as one empty line. Rows whose lines are
    all dropped are returned with an empty text.
    """
    key_col = unused_column_name(docs, "document")
    runs_col = unused_column_name(docs, "keep_runs")
    bitmaps = checkpoint_and_count(
        bitmaps.select("document", "keep_runs").toDF(key_col, runs_col),
        1 + F.size(runs_col),
    ).for_join

    def filter_lines(lines: Column) -> Column:
        kept_lines = F.flatten(
            F.transform(
                runs_col, lambda run: F.slice(lines, run["start"] + 1, run["length"])
            )
        )
        n_kept = F.aggregate(runs_col, F.lit(0), lambda acc, run: acc + run["length"])
        return F.struct(
            F.coalesce(F.array_join(kept_lines, "\n"), "text").alias("text"),
            F.size(lines).cast("long").alias("n_lines"),
            F.coalesce(F.size(lines) - n_kept, F.lit(0))
            .cast("long")
            .alias("n_dropped"),
        )

    return with_struct_fields(
        docs.join(bitmaps, document_key() == F.col(key_col), "left"),
        let(_split_lines(), filter_lines),
    ).drop(key_col, runs_col)


def _split_lines() -> Column:
    return F.split(null_to_empty("text"), "\n")


def _line_occurrences(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return the 128-bit hash, document and position of each line whose trimmed length is at least ``min_chars``."""
    row_id = F.monotonically_increasing_id().alias("row")
    split_docs = docs.select(
        document_key().alias("key"), row_id, _split_lines().alias("all")
    )
    with_line_counts = split_docs.select(
        "key.*", "row", F.size("all").alias("n_lines"), "all"
    )
    lines = with_line_counts.select(
        "doc_id",
        "text_hash",
        "row",
        "n_lines",
        F.posexplode("all").alias("position", "line"),
    )
    trimmed = F.btrim("line", F.lit(WHITE_SPACE))
    line_hash = F.unhex(
        F.md5(F.translate(trimmed, string.ascii_uppercase, string.ascii_lowercase))
    )
    return (
        lines.filter(F.length(trimmed) >= min_chars)
        .withColumn("line_hash", line_hash)
        .drop("line")
    )


def _first_documents_at_boundaries(
    partitioned: DataFrame, min_documents: int
) -> dict[bytes, int | None]:
    """Map each repeated hash at a partition boundary to its first document, with at most two entries per partition."""
    occurrences = partitioned.select(
        F.spark_partition_id().alias("range"), "line_hash", "doc_id"
    )
    boundaries = occurrences.groupBy("range").agg(
        F.array(F.min("line_hash"), F.max("line_hash")).alias("ends")
    )
    boundary_rows = occurrences.join(
        F.broadcast(boundaries.select(F.explode("ends").alias("line_hash"))),
        "line_hash",
        "left_semi",
    )
    # Spark also applies the rank limit before the shuffle, so each task sends only its top documents per hash.
    rank = F.row_number().over(
        Window.partitionBy("line_hash").orderBy(F.desc_nulls_last("doc_id"))
    )
    top_docs = (
        boundary_rows.drop("range")
        .distinct()
        .withColumn("rank", rank)
        .filter(F.col("rank") <= min_documents)
    )
    hash_stats = top_docs.groupBy("line_hash").agg(
        F.max("doc_id").alias("keeper"), F.count("*").alias("documents")
    )
    return {
        bytes(row.line_hash): row.keeper
        for row in hash_stats.filter(F.col("documents") >= min_documents).collect()
    }


def _build_keep_runs(dropped_positions: Column, n_lines: Column) -> Column:
    """Return the runs of positions below ``n_lines`` that are not in the sorted array ``dropped_positions``."""
    gaps = F.zip_with(
        F.array_prepend(dropped_positions, -1),
        F.array_append(dropped_positions, n_lines),
        lambda prev_pos, next_pos: F.struct(
            (prev_pos + 1).alias("start"), (next_pos - prev_pos - 1).alias("length")
        ),
    )
    return F.filter(gaps, lambda run: run["length"] > 0)
