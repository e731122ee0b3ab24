"""Momentum and linear-model allocation strategies for scoring days."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewick.columns import DAY_KEY, get_factor_columns
from tidewick.functions.allocation import alloc_linear, momentum_signal
from tidewick.models.folds import fold_report
from tidewick.models.linear import (
    LinearModel,
    fit_linear,
    fit_linear_per_series,
    walk_forward_linear,
)
from tidewick.models.store import model_exists, load_or_fit
from tidewick.operators.selection import align_schema
from tidewick.sources.commits import publish
from tidewick.sources.sinks import write_parquet
from tidewick.sources.tables import (
    deduplicate_factor_rows,
    choose_factor_series_strategy,
    load_delivered_days,
    load_history,
    load_scoring_days,
    read_table,
)
from tidewick.workspace import make_temp_path

MOMENTUM_SOURCES = (
    "lagged_market_forward_excess_returns",
    "lagged_forward_returns",
    "risk_free_rate",
)
MOMENTUM_SCHEMA = (
    "row_id BIGINT, series_id BIGINT, date_id BIGINT, "
    "lagged_market_forward_excess_returns DOUBLE, lagged_forward_returns DOUBLE, risk_free_rate DOUBLE"
)


def momentum_allocation_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return ``allocations`` for every scoring day, based on the previous day's excess return."""
    scoring_df = read_table(
        spark, data_dir, "scoring_rows", MOMENTUM_SCHEMA, optional=MOMENTUM_SOURCES
    )
    allocations_df = compute_momentum_allocations(
        deduplicate_factor_rows(scoring_df), DAY_KEY
    )
    with publish(spark, output_dir, "momentum") as run_dir:
        return write_parquet(allocations_df, f"{run_dir}/allocations")


def linear_allocation_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Write and return ``allocations`` for every scoring day, based on a linear forecast of its excess return.

    Uses the model saved in ``model_dir`` if there is one. Otherwise fits a model on the history and saves it there,
    or alongside the outputs if ``model_dir`` is not set.
    """
    with publish(spark, output_dir, "linear") as run_dir:
        model = load_or_fit_linear_model(
            spark, data_dir, model_dir or f"{run_dir}/model"
        )
        allocations_df = compute_linear_allocations(
            load_scoring_days(spark, data_dir), model, DAY_KEY
        )
        return write_parquet(allocations_df, f"{run_dir}/allocations")


def saved_model_scoring(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Score the delivered files with the linear model in ``model_dir``, aligning their schemas to its features.

    The history is read only if no model has been saved yet.
    """
    model_dir = model_dir or make_temp_path(spark, "linear-model")
    if not model_exists(spark, model_dir):
        fit_linear(load_history(spark, data_dir)).save(spark, model_dir)
    model = LinearModel.load(spark, model_dir)

    keys = ("file_id", "date_id", "series_id")
    aligned_df = align_schema(
        load_delivered_days(spark, data_dir, get_factor_columns(model.features)),
        model.features,
        keep=keys,
    )
    null_feature_count = F.expr(
        " + ".join(f"int({name} IS NULL)" for name in model.features)
    )
    return compute_linear_allocations(
        aligned_df.withColumn("n_defaulted", null_feature_count),
        model,
        (*keys, "n_defaulted"),
    )


def linear_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a separate linear model for every series and return its intercept and standardized coefficients."""
    return fit_linear_per_series(load_history(spark, data_dir))


def walk_forward_linear_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the pooled linear model on five walk-forward folds, so validation days follow training days."""
    return fold_report(
        spark,
        walk_forward_linear(
            load_history(spark, data_dir),
            choose_factor_series_strategy(spark, data_dir),
        ),
    )


def load_or_fit_linear_model(
    spark: SparkSession, data_dir: str, model_dir: str
) -> LinearModel:
    """Load the linear model from ``model_dir``, or fit one on the history and save it if none exists."""
    return load_or_fit(
        spark, model_dir, LinearModel, lambda: fit_linear(load_history(spark, data_dir))
    )


def compute_momentum_allocations(
    df: DataFrame, keep_cols: tuple[str, ...]
) -> DataFrame:
    """Select ``keep_cols`` from typed scoring rows and add the momentum ``signal`` and its ``allocation``."""
    signals_df = df.select(*keep_cols, momentum_signal(df.columns).alias("signal"))
    return signals_df.withColumn("allocation", alloc_linear("signal"))


def compute_linear_allocations(
    df: DataFrame, model: LinearModel, keep_cols: tuple[str, ...]
) -> DataFrame:
    """Select ``keep_cols`` from typed rows and add the model's ``predicted_return`` and its ``allocation``."""
    forecasts_df = model.predict(df).select(*keep_cols, "predicted_return")
    return forecasts_df.withColumn(
        "allocation", alloc_linear("predicted_return", dead_zone=0.0)
    )
