"""Walk-forward validation results for a pooled model."""

from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

REPORT_SCHEMA = pa.schema(
    {
        "fold": pa.int32(),
        "n_train": pa.int64(),
        "n_validation": pa.int64(),
        "score": pa.float64(),
        "rmse": pa.float64(),
        "is_best": pa.bool_(),
    }
)


class FoldResult(NamedTuple):
    """Sample counts and validation metrics for one fold. ``score`` is the correlation of prediction and target."""

    fold: int
    n_train: int
    n_validation: int
    score: float | None = None
    rmse: float | None = None


def best_fold(results: Sequence[FoldResult]) -> int | None:
    """Return the highest-scoring fold (the earliest on a tie), or ``None`` if no fold has a score."""
    scored = [result for result in results if result.score is not None]
    return (
        max(scored, key=lambda result: (result.score, -result.fold)).fold
        if scored
        else None
    )


def fold_report(spark: SparkSession, results: Sequence[FoldResult]) -> DataFrame:
    """Return one row per fold, with ``is_best`` flagging the best fold."""
    best = best_fold(results)
    rows = [{**result._asdict(), "is_best": result.fold == best} for result in results]
    return spark.createDataFrame(pa.Table.from_pylist(rows, REPORT_SCHEMA))
