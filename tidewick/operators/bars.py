"""Normalize and deduplicate raw candle records into one bar per market and day."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewick.columns import BAR_KEY, BAR_VALUES, CANDLE_FIELDS, CANDLE_TIME
from tidewick.functions.dates import candle_date
from tidewick.operators.selection import (
    cast_numeric,
    validate_date_range,
    filter_date_range,
    aggregate_column_stats,
)
from tidewick.operators.series import MARKET_DAYS
from tidewick.operators.versions import keep_latest


@dataclass(frozen=True)
class Selection:
    """Market and date filters for a job. Both dates are inclusive; an empty ``markets`` selects all markets."""

    start: date = date(2021, 1, 1)
    end: date = date(2025, 11, 28)
    markets: Sequence[str] = ()

    def __post_init__(self) -> None:
        validate_date_range(self.start, self.end)

    def of_markets(self, df: DataFrame) -> DataFrame:
        """Filter rows to the selected markets."""
        return df.filter(F.col("market").isin(*self.markets)) if self.markets else df

    def of_records(self, records: DataFrame) -> DataFrame:
        """Pre-filter raw candles by market and time. Timestamps sort as strings, which allows predicate pushdown."""
        return self.of_markets(records).filter(
            F.col(CANDLE_TIME).between(f"{self.start}", f"{self.end}T23:59:59")
        )

    def of_days(self, df: DataFrame) -> DataFrame:
        """Filter rows to the selected markets and date range."""
        return filter_date_range(self.of_markets(df), "date_kst", self.start, self.end)


DEFAULT_SELECTION = Selection()


def normalize_candles(records: DataFrame) -> DataFrame:
    """Rename candle fields to the bar schema, cast values to finite numbers and add ``date_kst`` (null if undated)."""
    renamed = cast_numeric(records.withColumnsRenamed(CANDLE_FIELDS), BAR_VALUES)
    return renamed.withColumn("date_kst", candle_date(CANDLE_TIME))


def get_dated_candles(records: DataFrame) -> DataFrame:
    """Return the normalized candle records that have a valid date, keeping all versions."""
    return normalize_candles(records).filter("date_kst IS NOT NULL").drop(CANDLE_TIME)


def deduplicate_candles(candles: DataFrame, *version_cols: str) -> DataFrame:
    """Keep the latest candle version for each market and day."""
    return keep_latest(
        candles.select(*BAR_KEY, *version_cols, *BAR_VALUES), BAR_KEY, *version_cols
    )


def records_to_bars(records: DataFrame) -> DataFrame:
    """Convert raw candle records to bars, keeping the latest arrival for each market and day."""
    return deduplicate_candles(get_dated_candles(records), "arrival_id")


def normalize(bars: DataFrame, selection: Selection) -> DataFrame:
    """Filter bars to ``selection`` and add a zero-based ``date_id`` per market. Missing days are not filled in."""
    numbered = MARKET_DAYS.numbered(selection.of_days(bars), position="date_id")
    return numbered.select(*BAR_KEY, *BAR_VALUES, "date_id")


def profile_bars(bars: DataFrame) -> DataFrame:
    """Return the date range, row count and null count for each market and price or volume column."""
    aggregates = [
        F.min("date_kst").alias("first_date"),
        F.max("date_kst").alias("last_date"),
        F.count("*").alias("n_rows"),
        F.count_if(F.isnull("cell")).alias("n_null"),
    ]
    return aggregate_column_stats(
        bars, ["market"], BAR_VALUES, "column_name", aggregates
    )
