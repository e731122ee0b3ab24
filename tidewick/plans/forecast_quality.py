"""Evaluation metrics for logged factor series forecasts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewick.columns import BENCHMARK, DAY_KEY, TARGET
from tidewick.functions.aggregates import correlation, rmse
from tidewick.functions.numeric import null_to_zero
from tidewick.operators.long_series import LongSeries
from tidewick.operators.model_quality import classifier_scores, mark_best_fold
from tidewick.operators.series import FACTOR_DAYS
from tidewick.operators.splits import RECENT_DAYS, split_by_share, with_fold_blocks
from tidewick.sources.tables import (
    choose_factor_series_strategy,
    load_history_with_forecasts,
)


def classifier_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the accuracy and exact AUC of the direction forecasts, per series and overall (scope ``all``)."""
    df = load_history_with_forecasts(spark, data_dir, "inner").filter(
        f"p_up IS NOT NULL AND {TARGET} IS NOT NULL"
    )
    predictions = df.selectExpr(
        "explode(array(string(series_id), 'all')) AS scope",
        "p_up",
        f"{TARGET} > 0 AS is_up",
    )
    return classifier_scores(predictions, LongSeries(("scope",), ("p_up",)))


def fold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the boosted forecasts on each walk-forward fold of a series' recent days, and flag its best fold."""
    series_strategy = choose_factor_series_strategy(spark, data_dir)
    df = load_history_with_forecasts(spark, data_dir).select(
        *DAY_KEY, TARGET, "boosted_pred"
    )
    validation_df = with_fold_blocks(
        series_strategy.tail(df, RECENT_DAYS), FACTOR_DAYS
    ).filter("block > 0")
    scores = validation_df.groupBy("series_id", F.col("block").alias("fold")).agg(
        F.count("boosted_pred").alias("n_pairs"),
        correlation("boosted_pred", null_to_zero(TARGET)).alias("score"),
    )
    return mark_best_fold(scores, ["series_id"])


def forecast_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each regressor's training and holdout RMSE per series to detect overfitting."""
    df = load_history_with_forecasts(spark, data_dir).select(
        *DAY_KEY, TARGET, BENCHMARK, "boosted_pred", "deep_pred"
    )
    model_metrics = F.array(
        _build_error_metrics("boosted", "boosted_pred", TARGET),
        _build_error_metrics("deep", "deep_pred", BENCHMARK),
    )
    metrics_df = (
        split_by_share(df, choose_factor_series_strategy(spark, data_dir))
        .groupBy("series_id")
        .agg(model_metrics.alias("models"))
    )
    per_model_df = metrics_df.select("series_id", F.inline("models"))
    return per_model_df.withColumn(
        "overfit_ratio", F.try_divide("rmse_validation", "rmse_train")
    )


def _build_error_metrics(
    model_name: str, prediction_col: str, label_col: str
) -> Column:
    train_label, validation_label = (
        F.when(in_split, F.col(label_col))
        for in_split in (F.col("is_train"), ~F.col("is_train"))
    )
    return F.struct(
        F.lit(model_name).alias("model"),
        F.regr_count(train_label, prediction_col).alias("n_train"),
        F.regr_count(validation_label, prediction_col).alias("n_validation"),
        rmse(train_label, prediction_col).alias("rmse_train"),
        rmse(validation_label, prediction_col).alias("rmse_validation"),
    )
