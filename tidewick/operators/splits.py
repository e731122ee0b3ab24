"""Train/test splits and time series cross-validation folds."""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewick.operators.ranks import Ranking
from tidewick.operators.series import Series

TEST_DAYS = 180
MIN_TRAIN_DAYS = 60
RECENT_DAYS = 800
TRAIN_SHARE = Fraction(4, 5)
FOLDS = 5
RANDOM_SPLIT_SEED = 123


def split_label(holdout_label: str, is_train_col: str = "is_train") -> Column:
    """Return ``'train'`` for training rows and ``holdout_label`` for the rest."""
    return F.when(F.col(is_train_col), "train").otherwise(holdout_label)


def split_last_n(
    df: DataFrame,
    series: Series,
    test_rows: int | Column = TEST_DAYS,
    min_train_rows: int = MIN_TRAIN_DAYS,
) -> DataFrame:
    """Hold out the last ``test_rows`` of each series, adding ``is_train`` and the series length ``n_total``.

    Series left with fewer than ``min_train_rows`` training rows are dropped.
    """
    train_rows = F.col("n_total") - test_rows
    eligible_df = series.numbered(df, length="n_total").filter(
        train_rows >= min_train_rows
    )
    return eligible_df.withColumn("is_train", F.col("position") < train_rows).drop(
        "position"
    )


def split_by_share(
    df: DataFrame, series: Series, train_fraction: Fraction = TRAIN_SHARE
) -> DataFrame:
    """Add ``position`` and ``is_train``, which marks the first ``train_fraction`` of each series, rounded down."""
    is_train = F.expr(
        f"position < length * {train_fraction.numerator} div {train_fraction.denominator}"
    )
    return series.numbered(df).withColumn("is_train", is_train).drop("length")


def before_common_cutoff(
    df: DataFrame, index_col: str, train_fraction: Fraction = TRAIN_SHARE
) -> Column:
    """Return a predicate for rows before the ``train_fraction`` quantile of ``index_col`` across all series.

    A model shared by all series needs a global cutoff: per-series cutoffs would leak future data into training.
    """
    ranking = Ranking(df, [index_col])
    if not ranking.size:
        return F.lit(False)
    return F.col(index_col) < ranking.value_at(
        math.floor(train_fraction * ranking.size)
    )


def split_at_random(
    df: DataFrame,
    keys: Sequence[str],
    train_fraction: Fraction = TRAIN_SHARE,
    seed: int = RANDOM_SPLIT_SEED,
) -> DataFrame:
    """Mark a random ``train_fraction`` of rows, rounded down, as ``is_train``, and add ``n_rows`` and ``n_held_out``.

    Rows are sampled by a hash of their unique integer ``keys``, so the split depends only on the seed and the set of
    keys, and is deterministic across task retries.
    """
    hashed_df = df.withColumn("_draw", F.xxhash64(F.lit(seed), *keys))
    ranking = Ranking(hashed_df, ["_draw", *keys])
    n_held_out = ranking.size - math.floor(train_fraction * ranking.size)
    counts = {
        "n_rows": F.lit(ranking.size).cast("bigint"),
        "n_held_out": F.lit(n_held_out).cast("bigint"),
    }
    return hashed_df.withColumns(
        {**counts, "is_train": ~ranking.among_first(n_held_out)}
    ).drop("_draw")


def with_fold_blocks(df: DataFrame, series: Series, n_folds: int = FOLDS) -> DataFrame:
    """Add ``block``: fold j validates on block j and trains on all earlier blocks, so block 0 is training-only.

    The last ``n_folds`` blocks of a series of N rows have N div (n_folds + 1) rows each. Series with at most
    ``n_folds`` rows are dropped.
    """
    numbered_df = series.numbered(df).filter(f"length > {n_folds}")
    block = F.expr(
        f"int(greatest(0, {n_folds} - (length - 1 - position) div greatest(1, length div {n_folds + 1})))"
    )
    return numbered_df.withColumn("block", block).drop("position", "length")


def with_fold_roles(df: DataFrame, series: Series, n_folds: int = FOLDS) -> DataFrame:
    """Explode each row into one row per ``fold`` that uses it, with ``role`` set to train or validation."""
    blocks_df = with_fold_blocks(df, series, n_folds)
    exploded_df = blocks_df.withColumn(
        "fold", F.expr(f"explode(sequence(greatest(block, 1), {n_folds}))")
    )
    return exploded_df.withColumn(
        "role", F.expr("if(fold = block, 'validation', 'train')")
    ).drop("block")
