"""Ordered per-series operations: the primitives that features, splits and backtests are built on."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StructField, StructType

from tidewick.columns import quoted
from tidewick.functions.numeric import null_to_zero
from tidewick.kernels.ewm import INFORMATIVE_COLUMN, Ewm, append_means
from tidewick.kernels.whole_series import append_numbers, to_medians

FrameStep = Callable[[DataFrame, str], DataFrame]

IS_REQUIRED = "_needed"


def mark_required_rows(
    df: DataFrame, window: str, condition: str, before: int
) -> DataFrame:
    """Add the ``IS_REQUIRED`` flag, true for rows matching ``condition`` and the ``before`` rows preceding each."""
    lookahead_window = f"{window} ROWS BETWEEN CURRENT ROW AND {before} FOLLOWING"
    return df.withColumn(
        IS_REQUIRED, F.expr(f"bool_or({condition}) OVER ({lookahead_window})")
    )


@dataclass(frozen=True)
class Series:
    """Window operations on series partitioned by ``by`` and sorted by ``order``.

    These columns must be non-null, and ``order`` must be unique within a series.

    One task sorts each series, and consecutive steps share that shuffle and sort. This suits series of bounded
    length, such as one row per calendar day. ``LongSeries`` gives the same results for series of any length.
    """

    by: tuple[str, ...]
    order: tuple[str, ...]

    @property
    def keys(self) -> tuple[str, ...]:
        return (*self.by, *self.order)

    @property
    def window(self) -> str:
        """The window specification as SQL text, for the expressions in ``functions.windows``."""
        return f"{self._partition} ORDER BY {', '.join(map(quoted, self.order))}"

    @property
    def so_far(self) -> WindowSpec:
        """The expanding window from the start of the series through the current row."""
        return (
            Window.partitionBy(*self.by)
            .orderBy(*self.order)
            .rowsBetween(Window.unboundedPreceding, 0)
        )

    @property
    def _partition(self) -> str:
        return f"PARTITION BY {', '.join(map(quoted, self.by))}" if self.by else ""

    def framed(
        self, df: DataFrame, step: FrameStep, before: int, after: int = 0
    ) -> DataFrame:
        """Apply ``step(df, window)``, which may read at most ``before`` preceding and ``after`` following rows."""
        return step(df, self.window)

    def numbered(
        self, df: DataFrame, position: str = "position", length: str = "length"
    ) -> DataFrame:
        """Add each row's zero-based position in its series, and the series' row count."""
        return df.withColumns(
            {
                position: F.expr(f"bigint(row_number() OVER ({self.window})) - 1"),
                length: F.expr(f"count(*) OVER ({self._partition})"),
            }
        )

    def tail(self, df: DataFrame, rows: int) -> DataFrame:
        """Return the last ``rows`` rows of each series. Spark discards most of the others before the shuffle."""
        desc_window = Window.partitionBy(*self.by).orderBy(*map(F.desc, self.order))
        return (
            df.withColumn("_rank", F.row_number().over(desc_window))
            .filter(F.col("_rank") <= rows)
            .drop("_rank")
        )

    def joined(self, df: DataFrame, lookup_df: DataFrame) -> DataFrame:
        """Left join ``lookup_df``, which must be unique on the join key ``by``. Unmatched series get nulls."""
        return df.join(lookup_df, list(self.by), "left")

    def annotated(self, df: DataFrame, aggregates: Mapping[str, Column]) -> DataFrame:
        """Add plain aggregates, computed over the whole series, to each of its rows."""
        series_window = Window.partitionBy(*self.by)
        return df.withColumns(
            {
                name: aggregate.over(series_window)
                for name, aggregate in aggregates.items()
            }
        )

    def with_medians(self, df: DataFrame, exprs: Mapping[str, str]) -> DataFrame:
        """Add the exact per-series median of each named SQL expression."""
        return df.withColumns(
            {
                name: F.expr(f"median({sql}) OVER ({self._partition})")
                for name, sql in exprs.items()
            }
        )

    def accumulated(
        self,
        df: DataFrame,
        value_col: str,
        running: str = "running",
        total: str = "total",
    ) -> DataFrame:
        """Add the running sum of ``value_col``, including the current row, and its series total."""
        sum_expr = F.sum(value_col)
        return df.withColumns(
            {
                running: sum_expr.over(self.so_far),
                total: sum_expr.over(Window.partitionBy(*self.by)),
            }
        )

    def compounded(self, df: DataFrame, **curves: str) -> DataFrame:
        """For each ``name=returns``, add the equity curve ``name`` and its running maximum ``<name>_peak``.

        Null returns count as 0. The peak starts at the first equity value, so a first-day loss is not a drawdown.
        """
        window = self.so_far
        df = df.withColumns(
            {
                name: F.product(1 + null_to_zero(returns)).over(window)
                for name, returns in curves.items()
            }
        )
        return df.withColumns(
            {f"{name}_peak": F.max(name).over(window) for name in curves}
        )

    def smoothed(self, df: DataFrame, means: Sequence[Ewm]) -> DataFrame:
        """Add exponentially weighted means. Every column is serialized through Arrow, so drop unused ones first."""
        if not means:
            return df
        return self._append_means(df.repartition(*self.by or [1]), means, traced=False)

    def with_history(
        self,
        df: DataFrame,
        step: FrameStep,
        before: int,
        means: Sequence[Ewm],
        only: str | None = None,
    ) -> DataFrame:
        """Add trailing-window columns and exponentially weighted means, keeping the rows matching ``only`` if given.

        The means always need the full history. The more expensive window columns are computed only over matching
        rows and their lookback.
        """
        if only is None:
            return self.smoothed(step(df, self.window), means)
        required_df = (
            self.smoothed(mark_required_rows(df, self.window, only, before), means)
            .filter(IS_REQUIRED)
            .drop(IS_REQUIRED)
        )
        return step(required_df, self.window).filter(only)

    def _append_means(
        self, partitioned_df: DataFrame, means: Sequence[Ewm], traced: bool
    ) -> DataFrame:
        suffixes = ("", "_age", "_weight") if traced else ("",)
        new_fields = [
            StructField(mean.name + suffix, DoubleType())
            for suffix in suffixes
            for mean in means
        ]
        new_fields += [StructField(INFORMATIVE_COLUMN, BooleanType())] if traced else []
        return partitioned_df.sortWithinPartitions(*self.keys).mapInArrow(
            partial(append_means, by=self.by, means=tuple(means), traced=traced),
            StructType(partitioned_df.schema.fields + new_fields),
        )


@dataclass(frozen=True)
class PresortedSeries(Series):
    """A ``Series`` whose rows are already contiguous and sorted within one partition, as after ``Series.smoothed``.

    Spark loses track of partitioning and ordering after a Python UDF, and would shuffle and sort again for a window.
    Positions and medians are computed within the existing partitions instead. Filters and projections preserve this
    layout; joins do not.
    """

    def numbered(
        self, df: DataFrame, position: str = "position", length: str = "length"
    ) -> DataFrame:
        df = df.drop(position, length)
        schema = StructType(
            df.schema.fields
            + [StructField(name, LongType()) for name in (position, length)]
        )
        return df.mapInArrow(
            partial(append_numbers, by=self.by, position=position, length=length),
            schema,
        )

    def with_medians(self, df: DataFrame, exprs: Mapping[str, str]) -> DataFrame:
        input_df = df.withColumns(
            {name: F.expr(f"double({sql})") for name, sql in exprs.items()}
        )
        return (
            input_df.mapInArrow(
                partial(to_medians, by=self.by, names=tuple(exprs)), input_df.schema
            )
            if exprs
            else df
        )


# A market has at most one bar per calendar day, however many candle records it has.
MARKET_DAYS = Series(("market",), ("date_kst",))

# For factor series that are known to be short, e.g. after filtering to their most recent days.
FACTOR_DAYS = Series(("series_id",), ("date_id",))
