"""Daily allocations from applying each market's backtested direction model to later bars."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewick.columns import BAR_KEY, BAR_VALUES
from tidewick.functions.allocation import alloc_by_model_kind, shrink_to_neutral
from tidewick.kernels.boosting import SmallTrees
from tidewick.models.per_market import forecast_test_days, kept_chance_of_up
from tidewick.operators.bars import DEFAULT_SELECTION, Selection
from tidewick.operators.candle_features import CANDLE_FEATURES, with_candle_features
from tidewick.operators.risk_control import with_vol_constraint
from tidewick.operators.series import MARKET_DAYS
from tidewick.operators.splits import TEST_DAYS
from tidewick.plans.candle_backtests import report_short_markets
from tidewick.plans.candle_ingest import dataset_cards
from tidewick.sources.commits import publish
from tidewick.sources.sinks import write_parquet, write_text_per_group
from tidewick.sources.tables import load_bars
from tidewick.workspace import checkpoint_df, run_concurrently


def candle_daily_allocation_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    markets: Sequence[str] = (),
    cutoff: date = DEFAULT_SELECTION.end,
) -> DataFrame:
    """Save each market's direction model and volatility cap as of ``cutoff``, and compute allocations from then on.

    Publishes ``models``, ``cards``, ``rejected_markets`` and ``allocations`` together. Later bars do not affect the
    models or earlier allocations, and ``allocate_with_saved_models`` scores them without retraining.
    """
    bars_df = checkpoint_df(
        Selection(markets=markets)
        .of_markets(load_bars(spark, data_dir))
        .select(*BAR_KEY, *BAR_VALUES)
    )
    history_df = bars_df.filter(F.col("date_kst") <= cutoff)
    selection = Selection(
        history_df.select(F.min("date_kst")).first()[0] or cutoff, cutoff
    )
    # Mask instead of filtering, so a market that starts after the cutoff is still reported, with no labelled days.
    masked_df = bars_df.withColumn(
        "close", F.when(F.col("date_kst") <= cutoff, F.col("close"))
    )
    with publish(spark, output_dir, "daily-allocations") as run_dir:
        run_concurrently(
            spark,
            lambda: _fit_models_and_vol_caps(history_df).write.parquet(
                f"{run_dir}/models"
            ),
            lambda: write_text_per_group(
                dataset_cards(history_df, selection),
                f"{run_dir}/cards",
                ["market"],
                "card",
            ),
            lambda: report_short_markets(masked_df, TEST_DAYS, run_dir),
        )
        return write_parquet(
            allocate_with_saved_models(bars_df, f"{run_dir}/models", cutoff),
            f"{run_dir}/allocations",
        )


def allocate_with_saved_models(
    bars_df: DataFrame, models_path: str, start_date: date
) -> DataFrame:
    """Return each bar's next-day allocation from ``start_date`` on, for markets with a model in ``models_path``."""
    features_df = with_candle_features(bars_df, only=f"date_kst >= DATE '{start_date}'")
    scored_df = features_df.join(
        bars_df.sparkSession.read.parquet(models_path), "market"
    ).withColumn("p_up", kept_chance_of_up())
    allocations_df = scored_df.withColumn(
        "allocation_raw",
        alloc_by_model_kind("model", "p_up", F.lit(None).cast("double")),
    )
    capped = shrink_to_neutral("allocation_raw", "vol_constraint_k").alias("allocation")
    return allocations_df.select(
        *BAR_KEY,
        "n_train",
        "next_ret",
        "p_up",
        "allocation_raw",
        "vol_constraint_k",
        capped,
    )


def _fit_models_and_vol_caps(history_df: DataFrame) -> DataFrame:
    """Return each market's ``fitted`` trees and medians, their ``features``, and its test-period volatility cap."""
    input_df = history_df.withColumns(
        {"model": F.lit("cls"), "test_days": F.lit(TEST_DAYS)}
    )
    forecasts_df = forecast_test_days(input_df, ["market"], SmallTrees())
    capped_df = with_vol_constraint(
        forecasts_df, MARKET_DAYS, "allocation_raw", "next_ret"
    ).filter("fitted IS NOT NULL")
    models_df = capped_df.selectExpr(
        "market",
        "model",
        "n_total - test_days AS n_train",
        "k AS vol_constraint_k",
        "fitted",
    )
    return models_df.withColumn("features", F.lit(list(CANDLE_FEATURES)))
