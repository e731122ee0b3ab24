"""Column selection, validation and casting, and simple row filters."""

import json
from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, IntegerType, LongType

from tidewick.columns import NON_FEATURES, quoted
from tidewick.functions.aggregates import null_fraction
from tidewick.functions.numeric import finite_sql

# Factor families that the walk-forward model uses: all except the flags.
CONTINUOUS_FAMILIES = ("m", "e", "i", "p", "v", "s")

MAX_NULL_FRACTION = 0.5


def require_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Return ``df`` unchanged, or raise ``ValueError`` listing the missing columns."""
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise ValueError(f"required columns are absent: {', '.join(missing)}")
    return df


def lowercase_column_names(df: DataFrame) -> DataFrame:
    """Lowercase all column names to match the library's naming convention for factors."""
    names = [name.lower() for name in df.columns]
    return df if names == df.columns else df.toDF(*names)


def get_columns_excluding(
    df: DataFrame, excluded: Iterable[str] = NON_FEATURES
) -> list[str]:
    """Return the column names that are not in ``excluded``, in schema order."""
    excluded = set(excluded)
    return [name for name in df.columns if name not in excluded]


def get_numeric_columns(
    df: DataFrame, excluded: Iterable[str] = NON_FEATURES
) -> list[str]:
    """Return the 32- and 64-bit numeric columns not in ``excluded``. Raise ``ValueError`` if there are none."""
    dtypes = (IntegerType, LongType, FloatType, DoubleType)
    names = [
        name
        for name in get_columns_excluding(df, excluded)
        if isinstance(df.schema[name].dataType, dtypes)
    ]
    if not names:
        raise ValueError("no numeric feature column remains")
    return names


def get_columns_with_prefix(
    names: Iterable[str], prefixes: tuple[str, ...] = CONTINUOUS_FAMILIES
) -> list[str]:
    """Return the names that start with one of ``prefixes`` (case-sensitive)."""
    return [name for name in names if name.startswith(prefixes)]


def find_dense_columns(
    df: DataFrame,
    names: Sequence[str],
    threshold: float = MAX_NULL_FRACTION,
    keep_equal: bool = True,
) -> list[str]:
    """Return the columns whose null fraction is below ``threshold``, or equal to it if ``keep_equal`` is set.

    Runs one aggregation.
    """
    if not names:
        return []
    null_fractions = df.select(
        *(F.coalesce(null_fraction(name), F.lit(1.0)) for name in names)
    ).first()
    return [
        name
        for name, frac in zip(names, null_fractions)
        if frac < threshold or (keep_equal and frac == threshold)
    ]


def cast_numeric(
    df: DataFrame, names: Iterable[str], strict: bool = False
) -> DataFrame:
    """Cast columns to finite doubles. Non-numeric strings become null, or fail the job if ``strict`` is set."""
    cast_exprs = {}
    for name in names:
        source = quoted(name)
        cast_sql = f"try_cast({source} AS DOUBLE)"
        if strict:
            error_sql = f"raise_error(concat('not a number: ', string({source})))"
            cast_sql = f"CASE WHEN {cast_sql} IS NULL AND {source} IS NOT NULL THEN {error_sql} ELSE {cast_sql} END"
        cast_exprs[name] = F.expr(finite_sql(cast_sql))
    return df.withColumns(cast_exprs)


def align_schema(
    df: DataFrame,
    names: Sequence[str],
    fill: float | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Align ``df`` to a training schema: the ``keep`` columns, followed by ``names`` cast to double.

    Missing ``names`` are filled with ``fill``, and extra columns are dropped.
    """
    existing = set(df.columns)
    fill_sql = "NULL" if fill is None else repr(float(fill))
    exprs = (
        f"try_cast({quoted(name) if name in existing else fill_sql} AS DOUBLE) AS {quoted(name)}"
        for name in names
    )
    return df.selectExpr(*map(quoted, keep), *exprs)


def validate_date_range(start: date, end: date) -> None:
    """Raise ``ValueError`` if ``start`` is after ``end``."""
    if start > end:
        raise ValueError(f"the start {start} is after the end {end}")


def filter_date_range(
    df: DataFrame, date_col: str, start: date, end: date
) -> DataFrame:
    """Return the rows with ``date_col`` between ``start`` and ``end``, inclusive."""
    validate_date_range(start, end)
    return df.filter(F.col(date_col).between(start, end))


def drop_unlabelled(df: DataFrame, *label_cols: str) -> DataFrame:
    """Drop the rows with a null in any of ``label_cols``."""
    return df.filter(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in label_cols))


def aggregate_column_stats(
    df: DataFrame,
    by: Sequence[str],
    names: Sequence[str],
    name_col: str,
    aggregates: Sequence[Column],
) -> DataFrame:
    """Return one row of ``aggregates`` per group and column in ``names``. The aggregates read values from ``cell``.

    Values are unpivoted in the partial aggregation stage, so only partial results are shuffled, different
    columns are merged by different tasks, and the plan stays small regardless of the number of columns.
    """
    unpivot_sql = f"posexplode(cast(array({', '.join(map(quoted, names))}) AS ARRAY<DOUBLE>)) AS (_index, cell)"
    stats_df = df.selectExpr("*", unpivot_sql).groupBy(*by, "_index").agg(*aggregates)
    names_array = F.from_json(F.lit(json.dumps(list(names))), "ARRAY<STRING>")
    if not by:
        # Match global aggregation semantics: return a row for each column even if the input is empty.
        indices_df = df.sparkSession.range(0, len(names), 1, 1).selectExpr(
            "int(id) AS _index"
        )
        stats_df = indices_df.join(stats_df, "_index", "left")
    return stats_df.select(
        *by,
        names_array[F.col("_index")].alias(name_col),
        *stats_df.columns[len(by) + 1 :],
    )
