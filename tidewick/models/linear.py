"""Linear regression on the excess return: pooled fits, per-series fits and walk-forward validation.

Missing features and targets are treated as 0, and features are standardized on the training rows. Spark ML's solver
is not used because collinear factors, which are common here, require the minimum-norm solution.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewick.columns import NON_FEATURES, TARGET, quoted
from tidewick.functions.numeric import double_sql
from tidewick.kernels import least_squares
from tidewick.models.folds import FoldResult
from tidewick.models.store import load_state, save_state
from tidewick.operators.selection import get_numeric_columns, require_columns
from tidewick.operators.series import Series
from tidewick.operators.splits import FOLDS, with_fold_blocks

MERGE_TASKS = 64
DAYS_PER_CHUNK = 65_536


@dataclass(frozen=True)
class LinearModel:
    """A fitted linear model with the feature list and scaling it was trained with."""

    features: list[str]
    means: list[float]
    scales: list[float]
    coefficients: list[float]
    intercept: float

    def predict(self, df: DataFrame, output_col: str = "predicted_return") -> DataFrame:
        """Add a prediction column. Null or missing features are treated as 0, and other columns are ignored."""
        terms = [double_sql(self.intercept)]
        for name, mean, scale, coefficient in zip(
            self.features, self.means, self.scales, self.coefficients
        ):
            value = f"coalesce({quoted(name)}, 0D)" if name in df.columns else "0D"
            terms.append(
                f"{double_sql(coefficient / scale)} * ({value} - {double_sql(mean)})"
            )
        return df.withColumn(output_col, F.expr(" + ".join(terms)))

    def save(self, spark: SparkSession, model_dir: str) -> None:
        save_state(spark, model_dir, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "LinearModel":
        return cls(**load_state(spark, model_dir))


def linear_features(df: DataFrame) -> list[str]:
    """Return the numeric columns, excluding IDs and outcomes. Raise if there are none or the target is missing."""
    return get_numeric_columns(
        require_columns(df, [TARGET]), ("series_id", *NON_FEATURES)
    )


def fit_linear(df: DataFrame) -> LinearModel:
    """Fit a pooled model on all rows in a single pass."""
    features = linear_features(df)
    factors = _pooled_factors(df, features, F.lit(0))
    if not factors:
        raise ValueError("there are no rows to fit on")
    fit = least_squares.solve(factors[0])
    return LinearModel(
        features,
        fit.means.tolist(),
        fit.scales.tolist(),
        fit.coefficients.tolist(),
        fit.intercept,
    )


def fit_linear_per_series(
    df: DataFrame, by: Sequence[str] = ("series_id",), index_col: str = "date_id"
) -> DataFrame:
    """Fit a model per series, returning one row per series and ``term`` with ``n_days`` and ``coefficient``.

    Each series is first factorized in chunks of consecutive days, so no task holds an entire long series in memory.
    """
    features = linear_features(df)
    width = len(features) + 2
    key_fields = [df.schema[name] for name in by]
    matrix_df = df.select(
        *by, F.expr(f"{index_col} div {DAYS_PER_CHUNK} AS chunk"), _matrix_row(features)
    )
    factors = matrix_df.groupBy(*by, "chunk").applyInArrow(
        lambda chunk: least_squares.factorize_group(chunk, by, width),
        StructType(key_fields + StructType.fromDDL("matrix ARRAY<DOUBLE>").fields),
    )
    fits = factors.groupBy(*by).applyInArrow(
        lambda chunks: least_squares.solve_group(chunks, by, width),
        StructType(
            key_fields + StructType.fromDDL("n_rows BIGINT, terms ARRAY<DOUBLE>").fields
        ),
    )
    terms = F.explode(
        F.map_from_arrays(F.lit(["intercept", *features]), "terms")
    ).alias("term", "coefficient")
    return fits.select(*by, F.col("n_rows").alias("n_days"), terms).select(
        *by, "term", "n_days", "coefficient"
    )


def walk_forward_linear(
    df: DataFrame, series: Series, n_folds: int = FOLDS
) -> list[FoldResult]:
    """Fit and evaluate the pooled model on every walk-forward fold.

    A single pass reduces each block of days to a matrix factor. Each fold is fitted by merging the factors of its
    training blocks and evaluated from the factor of its validation block, so no fold rescans the data.
    """
    features = linear_features(df)
    factors = _pooled_factors(
        with_fold_blocks(df, series, n_folds), features, F.col("block")
    )
    if not factors:
        return [FoldResult(fold, 0, 0) for fold in range(1, n_folds + 1)]
    results = []
    for fold in range(1, n_folds + 1):
        fit = least_squares.solve(
            least_squares.merge(
                [factors[block] for block in range(fold)], len(features) + 2
            )
        )
        n_validation = least_squares.solve(factors[fold]).rows
        results.append(
            FoldResult(
                fold,
                fit.rows,
                n_validation,
                *least_squares.evaluate(fit, factors[fold]),
            )
        )
    return results


def _matrix_row(features: Sequence[str]) -> Column:
    scale = double_sql(least_squares.ROW_SCALE)
    values = (f"{scale} * coalesce({quoted(name)}, 0D)" for name in (*features, TARGET))
    return F.expr(f"array({scale}, {', '.join(values)}) AS matrix")


def _pooled_factors(
    df: DataFrame, features: Sequence[str], group_col: Column
) -> dict[int, np.ndarray]:
    """Compute the matrix factor for each of a few groups, collecting up to ``MERGE_TASKS`` small matrices per group."""
    width = len(features) + 2
    schema = "part INT, matrix ARRAY<DOUBLE>"
    factorize = partial(least_squares.factor_partition, width=width)
    partition_factors = df.select(
        group_col.alias("part"), _matrix_row(features)
    ).mapInArrow(factorize, schema)
    repartitioned = partition_factors.withColumn(
        "task", F.spark_partition_id() % MERGE_TASKS
    ).repartition("task")
    matrices: dict[int, list[list[float]]] = {}
    for row in repartitioned.mapInArrow(factorize, schema).collect():
        matrices.setdefault(row.part, []).append(row.matrix)
    return {
        group_id: least_squares.merge(factors, width)
        for group_id, factors in matrices.items()
    }
