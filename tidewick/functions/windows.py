"""Window expressions over a time series. Frames are based on rows, not calendar days.

Each function takes a column name and ``window``, a SQL window specification such as ``Series.window``.
Expressions over the same window share a single shuffle and sort.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewick.columns import quoted


def lag(column: str, offset: int, window: str) -> Column:
    """Return the value ``offset`` rows before the current row."""
    return F.expr(f"lag({quoted(column)}, {offset}) OVER ({window})")


def lead(column: str, window: str) -> Column:
    """Return the next row's value."""
    return F.expr(f"lead({quoted(column)}) OVER ({window})")


def forward_fill(column: str, window: str) -> Column:
    """Fill nulls with the most recent non-null value, with no lookback limit."""
    return F.expr(
        f"last({quoted(column)}, true) OVER ({window} ROWS UNBOUNDED PRECEDING)"
    )


def pct_change(column: str, window: str) -> Column:
    """Compute the fractional change from the previous row; null if either value is null or the previous one is 0."""
    value = quoted(column)
    return F.expr(f"try_divide({value}, lag({value}) OVER ({window})) - 1")


def forward_return(column: str, window: str) -> Column:
    """Compute the one-period forward return (the next row's ``pct_change``), used as the current row's label."""
    value = quoted(column)
    return F.expr(f"try_divide(lead({value}) OVER ({window}), {value}) - 1")


def log_return(column: str, window: str) -> Column:
    """Compute the natural log return from the previous row; null unless both values are positive."""
    value = quoted(column)
    return F.expr(f"ln({value}) - ln(lag({value}) OVER ({window}))")
