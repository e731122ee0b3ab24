"""Rank factors and engineered features by their correlation with the excess return."""

from pyspark.sql import DataFrame, SparkSession

from tidewick.columns import TARGET, get_factor_columns
from tidewick.operators.factor_features import SCREENING_FEATURES, with_factor_features
from tidewick.operators.screening import (
    TOP_FEATURES,
    family_strength,
    feature_family,
    target_correlations,
    top_correlations,
)
from tidewick.operators.selection import require_columns
from tidewick.sources.commits import publish
from tidewick.sources.sinks import write_parquet
from tidewick.sources.tables import choose_factor_series_strategy, load_history

# An engineered feature with a lower standard deviation is constant apart from floating-point noise.
MIN_FEATURE_STDDEV = 1e-9


def pooled_target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate every raw factor with the excess return, pooled across all series."""
    history_df = require_columns(load_history(spark, data_dir), [TARGET])
    correlations_df = target_correlations(
        history_df, [], get_factor_columns(history_df.columns), TARGET
    )
    return correlations_df.selectExpr("feature AS factor", "n_pairs", "r")


def feature_screening_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    top: int = TOP_FEATURES,
) -> DataFrame:
    """Return each series' most correlated features, and write all ``correlations`` and the ``families`` summary."""
    with publish(spark, output_dir, "feature-screening") as run_dir:
        correlations_df = write_parquet(
            _compute_feature_correlations(spark, data_dir), f"{run_dir}/correlations"
        )
        write_parquet(
            family_strength(correlations_df, ["series_id"]), f"{run_dir}/families"
        )
    return top_correlations(correlations_df, ["series_id"], top)


def family_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean absolute target correlation per series and feature family."""
    return family_strength(
        _compute_feature_correlations(spark, data_dir), ["series_id"]
    )


def pooled_feature_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate every engineered feature with the excess return, pooling all series as a shared model would."""
    correlations_df = _compute_feature_correlations(spark, data_dir, by=())
    return correlations_df.select(
        "feature", feature_family().alias("family"), "r", "n_pairs"
    )


def _compute_feature_correlations(
    spark: SparkSession, data_dir: str, by: tuple[str, ...] = ("series_id",)
) -> DataFrame:
    history_df = require_columns(load_history(spark, data_dir), [TARGET])
    features_df = with_factor_features(
        history_df,
        choose_factor_series_strategy(spark, data_dir),
        SCREENING_FEATURES,
        keep=[TARGET],
    )
    return target_correlations(
        features_df,
        by,
        SCREENING_FEATURES.names(history_df.columns),
        TARGET,
        MIN_FEATURE_STDDEV,
    )
