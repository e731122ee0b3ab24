"""Preprocessing of factor series for modelling: profiling, imputation, scaling and training window selection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewick.columns import BENCHMARK, DAY_KEY, TARGET, get_factor_columns
from tidewick.functions import aggregates as agg
from tidewick.functions.numeric import scale_target
from tidewick.operators import imputation
from tidewick.operators.long_series import GLOBAL_SERIES
from tidewick.operators.selection import (
    MAX_NULL_FRACTION,
    get_columns_with_prefix,
    aggregate_column_stats,
)
from tidewick.operators.series import FACTOR_DAYS
from tidewick.operators.splits import RECENT_DAYS, TEST_DAYS, split_by_share
from tidewick.sources.commits import publish
from tidewick.sources.sinks import write_parquet
from tidewick.sources.tables import (
    choose_factor_series_strategy,
    load_history,
    load_scoring_days,
)

BY_SERIES = ["series_id"]

# Accuracy for percentile_approx: the rank error is at most the number of values divided by this.
MEDIAN_ACCURACY = 2_500


def factor_column_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each factor's null fraction per series and flag whether the deep and boosted models would select it."""
    df = choose_factor_series_strategy(spark, data_dir).numbered(
        load_history(spark, data_dir)
    )
    factors = get_factor_columns(df.columns)
    is_recent = F.col("length") - F.col("position") <= RECENT_DAYS
    agg_exprs = [
        agg.null_fraction("cell").alias("null_fraction"),
        agg.null_fraction("cell", among=is_recent).alias("recent_null_fraction"),
    ]
    is_continuous = F.col("factor").isin(get_columns_with_prefix(factors))
    return aggregate_column_stats(
        df, BY_SERIES, factors, "factor", agg_exprs
    ).withColumns(
        {
            "keep_deep": F.col("null_fraction") <= MAX_NULL_FRACTION,
            "keep_boosted": is_continuous
            & (F.col("recent_null_fraction") < MAX_NULL_FRACTION),
        }
    )


def benchmark_return_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize benchmark returns per series and flag near-constant series, which suggest a bad load."""
    return (
        load_history(spark, data_dir)
        .groupBy("series_id")
        .agg(
            F.count("*").alias("n_days"),
            F.count(BENCHMARK).alias("n_returns"),
            *agg.summary_stats(BENCHMARK, "return"),
            agg.is_flat(BENCHMARK).alias("is_flat"),
        )
    )


def return_sign_stats(
    spark: SparkSession, data_dir: str, n_days: int = TEST_DAYS
) -> DataFrame:
    """Count and average the positive and non-positive returns over the last ``n_days`` days of each series."""
    recent_df = choose_factor_series_strategy(spark, data_dir).tail(
        load_history(spark, data_dir).select(*DAY_KEY, BENCHMARK), n_days
    )
    return recent_df.groupBy("series_id").agg(*agg.return_sign_stats(BENCHMARK))


def realized_return_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-join realized returns from the history onto the scoring days. For evaluation only."""
    returns_df = load_history(spark, data_dir).select(
        *DAY_KEY, F.lit(True).alias("found"), BENCHMARK
    )
    joined_df = (
        load_scoring_days(spark, data_dir)
        .select(*DAY_KEY, "is_scored")
        .join(returns_df, list(DAY_KEY), "left")
    )
    return joined_df.selectExpr(
        *DAY_KEY, "is_scored", "found IS NOT NULL AS in_history", BENCHMARK
    )


def impute_mean(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute null factors in the scoring data with per-series historical means, which are written to ``means``.

    Only a series with no history falls back to the means of its own scoring data.
    """
    history = load_history(spark, data_dir)
    scoring = load_scoring_days(spark, data_dir)
    factors = get_factor_columns(history.columns)
    with publish(spark, output_dir, "factor-means") as publish_dir:
        history_means = write_parquet(
            imputation.fit_means(history, BY_SERIES, factors), f"{publish_dir}/means"
        )
    fallback_means = imputation.fit_means(scoring, BY_SERIES, factors).join(
        history_means, BY_SERIES, "left_anti"
    )
    series_strategy = choose_factor_series_strategy(spark, data_dir, with_scoring=True)
    imputed_df = imputation.impute(
        scoring, history_means.unionByName(fallback_means), series_strategy, factors
    )
    return imputed_df.selectExpr(*DAY_KEY, *factors, "n_filled")


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute null factors with each series' exact median over its training period."""
    series_strategy = choose_factor_series_strategy(spark, data_dir)
    history = load_history(spark, data_dir)
    factors = get_factor_columns(history.columns)
    split_df = split_by_share(history.selectExpr(*DAY_KEY, *factors), series_strategy)
    return imputation.impute_medians(split_df, series_strategy, factors).selectExpr(
        *DAY_KEY, *factors, "n_filled"
    )


def approx_median_fills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each factor's approximate median and exact non-null and null counts across all series in one pass."""
    history = load_history(spark, data_dir)
    agg_exprs = [
        F.count("cell").alias("n_values"),
        F.count_if(F.isnull("cell")).alias("n_null"),
        F.percentile_approx("cell", 0.5, MEDIAN_ACCURACY).alias("approx_median"),
    ]
    return aggregate_column_stats(
        history, [], get_factor_columns(history.columns), "factor", agg_exprs
    ).fillna(0, ["n_values", "n_null"])


def exact_median_fills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each factor's exact median across all series using distributed ranking."""
    history = load_history(spark, data_dir)
    medians = GLOBAL_SERIES.medians(
        history, {name: name for name in get_factor_columns(history.columns)}
    )
    return medians.unpivot([], None, "factor", "median")


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute null ``regime`` values with each series' mode."""
    # The join infers this filter for one side only. Applying it explicitly lets both sides reuse the scan and shuffle.
    regimes = (
        load_history(spark, data_dir)
        .select(*DAY_KEY, "regime")
        .filter("series_id IS NOT NULL")
    )
    modes = imputation.fit_mode(regimes, BY_SERIES, "regime")
    imputed_df = imputation.impute(
        regimes, modes, choose_factor_series_strategy(spark, data_dir), ["regime"]
    )
    return imputed_df.selectExpr(*DAY_KEY, "regime", "n_filled > 0 AS was_filled")


def standardize_factors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Standardize each series' factors with its training-period means and scales, which are written to ``scaling``."""
    series_strategy = choose_factor_series_strategy(spark, data_dir)
    history = load_history(spark, data_dir)
    factors = get_factor_columns(history.columns)
    df = history.selectExpr(*DAY_KEY, *factors)
    train_df = split_by_share(df, series_strategy).filter("is_train")
    scaling_params = imputation.fit_scaling(
        train_df, BY_SERIES, factors, F.max("date_id").alias("last_train_day")
    )
    with publish(spark, output_dir, "factor-scaling") as publish_dir:
        scaled_df = imputation.standardize(
            df,
            write_parquet(scaling_params, f"{publish_dir}/scaling"),
            series_strategy,
            factors,
        )
    return scaled_df.selectExpr(
        *DAY_KEY, "coalesce(date_id <= last_train_day, false) AS is_train", *factors
    )


def recent_training_window(
    spark: SparkSession, data_dir: str, n_days: int = RECENT_DAYS
) -> DataFrame:
    """Build a zero-filled training set with the scaled target from the last ``n_days`` days of each series."""
    series_strategy = choose_factor_series_strategy(spark, data_dir)
    history = load_history(spark, data_dir)
    factors = get_factor_columns(history.columns)
    recent_df = series_strategy.tail(
        history.selectExpr(*DAY_KEY, *factors, TARGET), n_days
    )
    numbered_df = FACTOR_DAYS.numbered(recent_df, position="window_pos")
    imputed_df = imputation.fill_constant(numbered_df, factors).withColumn(
        "scaled_target", scale_target(TARGET)
    )
    return imputed_df.selectExpr(*DAY_KEY, "window_pos", *factors, "scaled_target")
