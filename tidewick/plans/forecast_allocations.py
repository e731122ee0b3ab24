"""Allocations from logged factor series forecasts, with risk limits and strategy comparisons."""

from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewick.columns import BENCHMARK, DAY_KEY, TARGET
from tidewick.functions import aggregates as agg
from tidewick.functions.allocation import (
    DEFAULT_BLEND,
    NEUTRAL,
    NEUTRAL_PROBABILITY,
    Blend,
    alloc_linear,
    alloc_scaled,
    alloc_threshold,
    blend_allocations,
    shrink_to_neutral,
)
from tidewick.functions.numeric import strategy_return
from tidewick.functions.windows import lag
from tidewick.operators.backtest import classifier_returns
from tidewick.operators.risk_control import with_vol_constraint, with_vol_scale
from tidewick.operators.screening import TIE_DECIMALS
from tidewick.operators.selection import cast_numeric, drop_unlabelled
from tidewick.operators.series import FACTOR_DAYS
from tidewick.operators.splits import RECENT_DAYS, split_by_share
from tidewick.operators.sweeps import cross_join_param_grid
from tidewick.sources.tables import (
    choose_factor_series_strategy,
    load_factor_forecasts,
    load_history_with_forecasts,
    read_table,
)


def return_rule_allocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute linear, dead-zone, scaled and threshold allocations from the boosted return forecasts."""
    return load_factor_forecasts(spark, data_dir).select(
        *DAY_KEY,
        alloc_linear("boosted_pred", dead_zone=0.0).alias("alloc_linear"),
        alloc_linear("boosted_pred").alias("alloc_dead_zone"),
        alloc_scaled("boosted_pred").alias("alloc_scaled"),
        alloc_threshold("boosted_pred").alias("alloc_threshold"),
    )


def ensemble_blend(
    spark: SparkSession, data_dir: str, settings: Blend = DEFAULT_BLEND
) -> DataFrame:
    """Blend the three models' forecasts into one allocation and count the failed (null) forecasts on each day."""
    allocations = blend_allocations(settings)
    n_failed_expr = "int(p_up IS NULL) + int(boosted_pred IS NULL) + int(deep_pred IS NULL) AS n_failed"
    return (
        load_factor_forecasts(spark, data_dir)
        .withColumns(allocations)
        .selectExpr(*DAY_KEY, *allocations, n_failed_expr)
    )


def allocation_summary(
    spark: SparkSession, data_dir: str, settings: Blend = DEFAULT_BLEND
) -> DataFrame:
    """Summarize predicted probabilities and blended allocations per series, treating null probabilities as 0.5."""
    df = load_factor_forecasts(spark, data_dir).withColumns(blend_allocations(settings))
    return df.groupBy("series_id").agg(
        F.count("*").alias("n_days"),
        *agg.summary_stats(F.coalesce("p_up", F.lit(NEUTRAL_PROBABILITY)), "p"),
        *agg.summary_stats("allocation", "allocation"),
    )


def vol_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale each series' recent allocations toward cash so that the strategy meets the volatility cap."""
    series_strategy = choose_factor_series_strategy(spark, data_dir)
    df = load_history_with_forecasts(spark, data_dir)
    allocations_df = df.select(
        *DAY_KEY, BENCHMARK, alloc_scaled("boosted_pred").alias("allocation_raw")
    )
    recent_df = drop_unlabelled(
        series_strategy.tail(allocations_df, RECENT_DAYS), BENCHMARK
    )
    scaled_df = with_vol_scale(recent_df, FACTOR_DAYS, "allocation_raw", BENCHMARK)
    return scaled_df.selectExpr(
        *DAY_KEY,
        "allocation_raw",
        "vol_scale",
        "vol_scale * allocation_raw AS allocation",
    )


def vol_constraint_out_of_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the volatility constraint on each series' training period and evaluate it on the holdout period."""
    series_strategy = choose_factor_series_strategy(spark, data_dir)
    df = load_history_with_forecasts(spark, data_dir).select(
        *DAY_KEY, BENCHMARK, "p_up"
    )
    returns_df = classifier_returns(split_by_share(df, series_strategy))
    constrained_df = with_vol_constraint(
        returns_df, series_strategy, "allocation", BENCHMARK, fit_on="is_train"
    )
    constrained_return = strategy_return(
        shrink_to_neutral("allocation", "k"), BENCHMARK
    )
    split_filters = {"train": F.col("is_train"), "holdout": ~F.col("is_train")}
    ratios = constrained_df.groupBy("series_id").agg(
        *(
            F.count_if(in_split).alias(f"n_{name}")
            for name, in_split in split_filters.items()
        ),
        F.max("k").alias("k"),
        *(
            agg.vol_ratio(
                F.when(in_split, constrained_return), F.when(in_split, F.col(BENCHMARK))
            ).alias(f"ratio_{name}")
            for name, in_split in split_filters.items()
        ),
    )
    return ratios.filter("n_train > 1 AND n_holdout > 1")


def blend_settings_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every candidate dead zone, gain and weighting on every series. Non-finite settings are skipped."""
    param_names = [field.name for field in fields(Blend)]
    param_grid = cast_numeric(
        read_table(spark, data_dir, "blend_settings"), param_names
    ).dropna()
    df = drop_unlabelled(
        load_history_with_forecasts(spark, data_dir, "inner"), BENCHMARK
    )
    trials = cross_join_param_grid(
        df.select(*DAY_KEY, BENCHMARK, "p_up", "boosted_pred", "deep_pred"), param_grid
    )
    allocation = blend_allocations(Blend(*param_names))["allocation"]
    returns_df = trials.withColumn("earned", strategy_return(allocation, BENCHMARK))
    return returns_df.groupBy("setting_id", "series_id").agg(
        F.count("*").alias("n_days"),
        agg.sharpe("earned", agg.TRADING_DAYS).alias("sharpe"),
        agg.vol_ratio("earned", BENCHMARK).alias("vol_ratio"),
        agg.total_return("earned").alias("total_return"),
    )


def strategy_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the buy-and-hold, momentum, scaled forecast and ensemble strategies by Sharpe ratio within each series."""
    df = load_history_with_forecasts(spark, data_dir)
    df = choose_factor_series_strategy(spark, data_dir).framed(
        df.select(*DAY_KEY, TARGET, BENCHMARK, "p_up", "boosted_pred", "deep_pred"),
        lambda series_df, window: series_df.withColumn(
            "last_excess", lag(TARGET, 1, window)
        ),
        before=1,
    )
    strategies = {
        "buy_and_hold": F.lit(NEUTRAL),
        "momentum": alloc_linear("last_excess"),
        "scaled": alloc_scaled("boosted_pred"),
        "ensemble": blend_allocations()["allocation"],
    }
    return_structs = (
        F.struct(
            F.lit(name).alias("strategy"),
            strategy_return(allocation, BENCHMARK).alias("earned"),
        )
        for name, allocation in strategies.items()
    )
    metrics_df = (
        drop_unlabelled(df, BENCHMARK)
        .select("series_id", F.inline(F.array(*return_structs)))
        .groupBy("series_id", "strategy")
        .agg(
            F.count("*").alias("n_days"),
            agg.realized_vol("earned", agg.TRADING_DAYS).alias("volatility"),
            agg.sharpe("earned", agg.TRADING_DAYS).alias("sharpe"),
            agg.total_return("earned").alias("total_return"),
        )
    )
    rank_window = Window.partitionBy("series_id").orderBy(
        F.round("sharpe", TIE_DECIMALS).desc(), "strategy"
    )
    return metrics_df.withColumn("sharpe_rank", F.row_number().over(rank_window))
