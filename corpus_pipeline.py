"""Corpus preprocessing pipeline: language filtering, line deduplication, near deduplication and sequence packing.

Each stage takes the Spark session, the previous stage's output and the data directory. Its output is materialized
as Parquet on shared storage and read back, so losing an executor recomputes at most part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewick.llm.language_id import fit_language_model, filter_by_language_score
from tidewick.llm.line_dedup import remove_repeated_lines
from tidewick.llm.near_dedup import drop_near_duplicates
from tidewick.llm.reports import packing_manifest, read_documents
from tidewick.workspace import stage_as_parquet


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language ID model on the labelled rows and keep documents that are at least 50% in one language.

    Drops texts that are null, empty or contain no letters. Rows are never modified, and are not dropped for having
    a null ``lang`` or being duplicates.
    """
    return filter_by_language_score(docs, fit_language_model(docs))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by three or more documents from all but one of them, and recompute ``n_chars``.

    Drops documents that become blank as a result. Null texts stay null, and duplicate rows count as one document.
    """
    deduped_df = remove_repeated_lines(
        docs.select(F.struct("*").alias("row"), "doc_id", "text")
    )
    filtered_df = deduped_df.filter(
        (F.col("n_dropped") == 0) | F.col("text").rlike(r"\S")
    )
    updated_df = filtered_df.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")
    return updated_df.withColumn("n_chars", F.length("text").cast("long"))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest ID in each group of exact or near duplicates. Texts with no words are all kept."""
    return drop_near_duplicates(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 4,096-token sequences. A null or empty text contributes only its end-of-text token."""
    return packing_manifest(docs)


STAGES = [
    ("language_id", language_id),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return the packing manifest."""
    docs = read_documents(spark, sf_dir)
    for stage_name, stage_fn in STAGES:
        docs = stage_as_parquet(stage_fn(spark, docs, sf_dir), stage_name)
    return docs
