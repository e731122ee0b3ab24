"""Per-series choice between single-task and distributed processing."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewick.kernels.ewm import Ewm
from tidewick.operators.long_series import DEFAULT_TILE_ROWS, LongSeries
from tidewick.operators.series import FrameStep, Series

MAX_SERIES_ROWS_CONF = "spark.tidewick.maxSeriesRows"
DEFAULT_MAX_SERIES_ROWS = 100_000

MAX_LISTED_SERIES = 1_000


def get_max_series_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows of one series that a single task should process."""
    return int(spark.conf.get(MAX_SERIES_ROWS_CONF, str(DEFAULT_MAX_SERIES_ROWS)))


def choose_series_strategy(df: DataFrame, key: str, index_col: str) -> Series:
    """Estimate the series lengths in ``df`` and return the cheapest strategy that does not overload a task.

    ``index_col`` is the integer column that orders a series. ``df`` need not be deduplicated: a series' length is
    bounded by both its row count and its index range. Only the key and index columns are read.
    """
    max_rows = get_max_series_rows(df.sparkSession)
    index_range = F.coalesce(
        F.try_subtract(F.max(index_col), F.min(index_col)), F.lit(max_rows)
    )
    flags_df = df.groupBy(key).agg(
        ((F.count("*") > max_rows) & (index_range >= max_rows)).alias("is_long")
    )
    long_keys = sorted(
        row[key] for row in flags_df.filter("is_long").take(MAX_LISTED_SERIES + 1)
    )
    if not long_keys:
        return Series((key,), (index_col,))
    long = LongSeries((key,), (index_col,), tile_rows=min(max_rows, DEFAULT_TILE_ROWS))
    return (
        long
        if len(long_keys) > MAX_LISTED_SERIES
        else MixedSeries(long.by, long.order, long, tuple(long_keys))
    )


@dataclass(frozen=True)
class MixedSeries(Series):
    """Applies the ``long`` strategy only to the series in ``long_keys``, so the others avoid its overhead."""

    long: LongSeries
    long_keys: tuple

    def framed(
        self, df: DataFrame, step: FrameStep, before: int, after: int = 0
    ) -> DataFrame:
        return self._each_way(
            df, lambda series, subset_df: series.framed(subset_df, step, before, after)
        )

    def numbered(
        self, df: DataFrame, position: str = "position", length: str = "length"
    ) -> DataFrame:
        return self._each_way(
            df, lambda series, subset_df: series.numbered(subset_df, position, length)
        )

    def tail(self, df: DataFrame, rows: int) -> DataFrame:
        return self._each_way(
            df, lambda series, subset_df: series.tail(subset_df, rows)
        )

    def joined(self, df: DataFrame, lookup_df: DataFrame) -> DataFrame:
        """Left join, broadcasting the long series' lookup rows (at most ``MAX_LISTED_SERIES``) to avoid a shuffle."""
        long_df = df.filter(self._is_long).join(
            F.broadcast(lookup_df.filter(self._is_long)), list(self.by), "left"
        )
        return super().joined(df.filter(~self._is_long), lookup_df).unionByName(long_df)

    def annotated(self, df: DataFrame, aggregates: Mapping[str, Column]) -> DataFrame:
        return self._each_way(
            df, lambda series, subset_df: series.annotated(subset_df, aggregates)
        )

    def with_medians(self, df: DataFrame, exprs: Mapping[str, str]) -> DataFrame:
        return self._each_way(
            df, lambda series, subset_df: series.with_medians(subset_df, exprs)
        )

    def accumulated(
        self,
        df: DataFrame,
        value_col: str,
        running: str = "running",
        total: str = "total",
    ) -> DataFrame:
        return self._each_way(
            df,
            lambda series, subset_df: series.accumulated(
                subset_df, value_col, running, total
            ),
        )

    def compounded(self, df: DataFrame, **curves: str) -> DataFrame:
        return self._each_way(
            df, lambda series, subset_df: series.compounded(subset_df, **curves)
        )

    def smoothed(self, df: DataFrame, means: Sequence[Ewm]) -> DataFrame:
        return self._each_way(
            df, lambda series, subset_df: series.smoothed(subset_df, means)
        )

    def with_history(
        self,
        df: DataFrame,
        step: FrameStep,
        before: int,
        means: Sequence[Ewm],
        only: str | None = None,
    ) -> DataFrame:
        return self._each_way(
            df,
            lambda series, subset_df: series.with_history(
                subset_df, step, before, means, only
            ),
        )

    @property
    def _is_long(self) -> Column:
        return F.col(*self.by).isin(*self.long_keys)

    def _each_way(
        self, df: DataFrame, operation: Callable[[Series, DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply ``operation`` to the short and long series separately and union the results.

        Both filters are on the series key, so Spark pushes them down to the scan.
        """
        short_df = operation(Series(self.by, self.order), df.filter(~self._is_long))
        return short_df.unionByName(operation(self.long, df.filter(self._is_long)))
