"""Create input tables from raw files. An existing table is never overwritten."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewick.operators.selection import lowercase_column_names, require_columns
from tidewick.sources.factor_csv import read_csv
from tidewick.sources.pages import read_page_files
from tidewick.sources.sinks import write_parquet
from tidewick.sources.tables import get_table_path, cast_factor_columns
from tidewick.workspace import checkpoint_df

log = logging.getLogger(__name__)


def read_factor_csv(spark: SparkSession, path: str, series_id: int = 1) -> DataFrame:
    """Read typed factor rows from CSV files whose header includes ``date_id``.

    If the ``series_id`` column is missing, all rows belong to one series. If ``row_id`` is missing, it is generated
    so that versions are ordered by file modification time, then file path, then position within the file.
    """
    df = require_columns(lowercase_column_names(read_csv(spark, path)), ["date_id"])
    if "row_id" not in df.columns:
        metadata_cols = (
            f"_metadata.file_{suffix}"
            for suffix in ("modification_time", "path", "block_start")
        )
        line_id = F.monotonically_increasing_id().alias("line")
        df = _assign_ids_in_source_order(
            df.withColumn("_place", F.struct(*metadata_cols, line_id)), "row_id"
        )
    if "series_id" not in df.columns:
        df = df.withColumn("series_id", F.lit(series_id))
    keys = "row_id", "series_id", "date_id"
    return cast_factor_columns(df).select(
        *(F.col(key).cast("bigint") for key in keys), *df.drop(*keys).columns
    )


def import_factor_csv(
    spark: SparkSession,
    path: str,
    data_dir: str,
    table: str = "factor_history",
    series_id: int = 1,
) -> DataFrame:
    """Create ``factor_history`` or ``scoring_rows`` from the output of ``read_factor_csv``."""
    return write_parquet(
        read_factor_csv(spark, path, series_id), get_table_path(data_dir, table)
    )


def import_page_files(spark: SparkSession, path: str, data_dir: str) -> DataFrame:
    """Create ``candles`` from saved API responses, treating candles in later files as newer versions.

    Candles without a market are quarantined in ``rejected_candles``, with their source file and rejection reason.
    """
    records_df = checkpoint_df(read_page_files(spark, path))
    valid_df = records_df.filter("reason IS NULL").withColumn(
        "_place", F.struct("fetched_at", "file", "place")
    )
    candles_df = _assign_ids_in_source_order(
        valid_df.drop("reason", "file", "place"), "arrival_id"
    )
    imported_df = write_parquet(candles_df, get_table_path(data_dir, "candles"))
    if rejected_count := write_parquet(
        records_df.filter("reason IS NOT NULL"),
        get_table_path(data_dir, "rejected_candles"),
    ).count():
        log.warning(
            "%d candles name no market; see %s",
            rejected_count,
            get_table_path(data_dir, "rejected_candles"),
        )
    return imported_df


def _assign_ids_in_source_order(df: DataFrame, id_col: str) -> DataFrame:
    """Replace ``_place`` with an ID that increases in the same order.

    The sort is needed because Spark orders input files by size.
    """
    return (
        df.orderBy("_place")
        .drop("_place")
        .select(F.monotonically_increasing_id().alias(id_col), "*")
    )
