"""Train/validation splits of the factor history: chronological, random and walk-forward."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewick.columns import DAY_KEY
from tidewick.operators import splits
from tidewick.sources.tables import choose_factor_series_strategy, load_history
from tidewick.workspace import checkpoint_df


def split_by_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each series 80/20 chronologically, and also at a global cutoff date for models pooled across series."""
    keys_df = checkpoint_df(_load_history_keys(spark, data_dir))
    split_df = splits.split_by_share(
        keys_df, choose_factor_series_strategy(spark, data_dir)
    )
    return split_df.withColumn(
        "before_cutoff", splits.before_common_cutoff(keys_df, "date_id")
    ).select(
        *DAY_KEY,
        F.col("position").alias("day_pos"),
        splits.split_label("holdout").alias("split"),
        splits.split_label("holdout", "before_cutoff").alias("pooled_split"),
    )


def split_random(
    spark: SparkSession, data_dir: str, seed: int = splits.RANDOM_SPLIT_SEED
) -> DataFrame:
    """Assign a reproducible random 20% of all days to validation. This leaks future data, so scores are optimistic."""
    split_df = splits.split_at_random(
        checkpoint_df(_load_history_keys(spark, data_dir)), DAY_KEY, seed=seed
    )
    renamed_df = split_df.withColumnsRenamed(
        {"n_rows": "n_days", "n_held_out": "n_validation"}
    )
    return renamed_df.select(
        *DAY_KEY,
        "n_days",
        "n_validation",
        splits.split_label("validation").alias("split"),
    )


def expanding_folds(
    spark: SparkSession, data_dir: str, n_folds: int = splits.FOLDS
) -> DataFrame:
    """Assign each series' days to walk-forward folds in which training data always precedes validation data."""
    folds_df = splits.with_fold_roles(
        _load_history_keys(spark, data_dir),
        choose_factor_series_strategy(spark, data_dir),
        n_folds,
    )
    return folds_df.select("series_id", "fold", "date_id", "role")


def _load_history_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_history(spark, data_dir).select(*DAY_KEY)
