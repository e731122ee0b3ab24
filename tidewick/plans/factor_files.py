"""Validation, schema inference and ingestion of daily factor CSV files, and upserts into the history table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewick.columns import DAY_KEY, get_factor_columns
from tidewick.models.linear import LinearModel, fit_linear
from tidewick.operators.versions import keep_latest
from tidewick.plans.simple_strategies import compute_linear_allocations
from tidewick.sources.commits import publish
from tidewick.sources.factor_csv import (
    collect_header_factors,
    infer_column_types,
    get_rejected_records,
    get_training_columns,
    parse_typed_records,
    get_latest_valid_records,
    validate_files,
)
from tidewick.sources.sinks import write_parquet
from tidewick.sources.stored import StoredTable
from tidewick.sources.tables import load_delivered_days, load_history, read_table
from tidewick.workspace import make_temp_path, checkpoint_df, run_concurrently


def factor_csv_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each file for required columns, ragged records and values that would fail a strict numeric cast."""
    return validate_files(read_table(spark, data_dir, "factor_files"))


def factor_csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each column's type from all of its values, so a column with leading nulls is not inferred as a string."""
    return infer_column_types(read_table(spark, data_dir, "factor_files"))


def rejected_factor_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files and records rejected during ingestion, with their raw text so the sender can correct them."""
    return get_rejected_records(
        parse_typed_records(read_table(spark, data_dir, "factor_files"))
    )


def factor_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest files with differing headers into the typed ``days`` table and write invalid input to ``rejected``."""
    records = checkpoint_df(
        parse_typed_records(read_table(spark, data_dir, "factor_files"))
    )
    with publish(spark, output_dir, "factor-ingest") as publish_dir:
        valid_df, _ = run_concurrently(
            spark,
            lambda: write_parquet(
                get_latest_valid_records(records), f"{publish_dir}/days"
            ),
            lambda: write_parquet(
                get_rejected_records(records), f"{publish_dir}/rejected"
            ),
        )
    return valid_df


def factor_history_upsert(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Initialize the history table if it does not exist, upsert the delivered records, and return the table.

    The history's schema determines which factor columns the table has and which are read from the files.
    """
    table = StoredTable(
        spark, store_dir or make_temp_path(spark, "factor-history"), DAY_KEY
    )
    if not table.exists():
        history = load_history(spark, data_dir)
        audit_exprs = ("'kept' AS action", "bigint(NULL) AS file_id")
        table.replace(
            history.selectExpr(
                *DAY_KEY,
                *audit_exprs,
                *get_training_columns(get_factor_columns(history.columns)),
            )
        )
    merge_delivered_days(
        table,
        load_delivered_days(
            spark, data_dir, get_factor_columns(table.written().columns)
        ),
    )
    return table.read()


def factor_onboarding_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add new factors from the delivered files to the history schema, refit the linear model and rescore every day.

    A factor is new if it is absent from the history and non-null in at least one deduplicated record. Writes the
    ``rejected`` files and records, the merged ``history``, the ``model`` and the ``allocations``.
    """
    files = read_table(spark, data_dir, "factor_files")
    history = load_history(spark, data_dir)
    existing_factors = get_factor_columns(history.columns)
    candidate_factors = [
        name for name in collect_header_factors(files) if name not in existing_factors
    ]
    records = checkpoint_df(
        parse_typed_records(files, existing_factors + candidate_factors)
    )
    updates_df = checkpoint_df(
        keep_latest(get_latest_valid_records(records), DAY_KEY, "file_id")
    )
    non_null_counts = (
        updates_df.select(*map(F.count, candidate_factors)).first()
        if candidate_factors
        else ()
    )
    new_factors = [
        name for name, count in zip(candidate_factors, non_null_counts) if count
    ]

    unchanged_df = history.join(updates_df, list(DAY_KEY), "left_anti")
    merged_df = updates_df.unionByName(unchanged_df, allowMissingColumns=True)
    with publish(spark, output_dir, "factor-onboarding") as publish_dir:
        write_parquet(get_rejected_records(records), f"{publish_dir}/rejected")
        train_df = write_parquet(
            merged_df.select(
                *DAY_KEY,
                "file_id",
                *get_training_columns(existing_factors + new_factors),
            ),
            f"{publish_dir}/history",
        )
        fit_linear(train_df.drop("file_id")).save(spark, f"{publish_dir}/model")
        model = LinearModel.load(spark, f"{publish_dir}/model")
        metadata_cols = {
            "n_factors": F.lit(len(model.features)),
            "new_factors": F.concat_ws(
                ",", *(F.when(F.isnotnull(name), name) for name in new_factors)
            ),
        }
        allocations = compute_linear_allocations(
            train_df.withColumns(metadata_cols),
            model,
            (*DAY_KEY, "file_id", *metadata_cols),
        )
        return write_parquet(allocations, f"{publish_dir}/allocations")


def merge_delivered_days(table: StoredTable, updates_df: DataFrame) -> None:
    """Upsert complete daily records in a single merge. The highest ``file_id`` wins regardless of merge order.

    ``action`` records each row's change type relative to the initial load of the history.
    """
    existing_df = table.read().selectExpr(
        *DAY_KEY, "action AS stored_action", "file_id AS stored_file"
    )
    changes_df = keep_latest(updates_df, DAY_KEY, "file_id").join(
        existing_df, list(DAY_KEY), "left"
    )
    upserts_df = changes_df.filter("stored_file IS NULL OR file_id > stored_file")
    action_expr = (
        "if(stored_action IN ('kept', 'updated'), 'updated', 'inserted') AS action"
    )
    table.merge(
        upserts_df.selectExpr(
            *DAY_KEY,
            action_expr,
            "file_id",
            *get_training_columns(get_factor_columns(updates_df.columns)),
        )
    )
