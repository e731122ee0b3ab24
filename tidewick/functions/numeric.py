"""Row-wise arithmetic. A null input or division by zero yields null, never an error, NaN or infinity."""

from pyspark.sql import Column
from pyspark.sql import functions as F

Operand = Column | str | float

# Replaces a zero denominator in the ratio of two factors.
RATIO_EPSILON = 1e-6

# Scales daily returns to roughly unit magnitude for model training.
TARGET_SCALE = 400.0

# Lower bound on peak equity, so drawdown stays defined after a total loss.
PEAK_FLOOR = 1e-12


def as_column(operand: Operand) -> Column:
    """Convert a column, column name or number to a Column."""
    return F.col(operand) if isinstance(operand, str) else F.lit(operand)


def double_sql(value: float) -> str:
    """Return a SQL expression for ``value`` as a double, with no loss of precision."""
    return f"double('{float(value)!r}')"


def finite_sql(expression: str) -> str:
    """Return SQL that replaces NaN and +/-infinity in ``expression`` with null. Spark orders NaN above infinity."""
    return f"CASE WHEN abs({expression}) < double('inf') THEN {expression} END"


def clip(value: Operand, low: float, high: float) -> Column:
    """Clip ``value`` to [low, high]. Unlike ``least`` and ``greatest``, this preserves nulls."""
    value = as_column(value)
    return (
        F.when(value < low, float(low)).when(value > high, float(high)).otherwise(value)
    )


def null_to_zero(value: Operand) -> Column:
    """Replace nulls in ``value`` with 0."""
    return F.coalesce(as_column(value), F.lit(0.0))


def ratio_epsilon(numerator: Operand, denominator: Operand) -> Column:
    """Compute a ratio for model features: a zero denominator becomes epsilon, then epsilon is always added to it."""
    divisor = as_column(denominator)
    return F.try_divide(
        as_column(numerator),
        F.when(divisor == 0, RATIO_EPSILON).otherwise(divisor) + RATIO_EPSILON,
    )


def ratio_filled(numerator: Operand, denominator: Operand) -> Column:
    """Compute a ratio for feature screening, replacing a zero or null denominator with epsilon."""
    divisor = as_column(denominator)
    return as_column(numerator) / F.when(divisor != 0, divisor).otherwise(RATIO_EPSILON)


def pair_difference(left: Operand, right: Operand) -> Column:
    """Compute the spread between two factors."""
    return as_column(left) - as_column(right)


def high_low_range(high: Operand, low: Operand, close: Operand) -> Column:
    """Compute the daily high-low range as a fraction of the close."""
    return F.try_divide(pair_difference(high, low), as_column(close))


def open_close_return(open_price: Operand, close_price: Operand) -> Column:
    """Compute the daily open-to-close return."""
    return F.try_divide(pair_difference(close_price, open_price), as_column(open_price))


def direction_label(returns: Operand) -> Column:
    """Build the classification label: 1 for a positive return, 0 for a non-positive one, null if missing."""
    return (as_column(returns) > 0).cast("int")


def scale_target(returns: Operand, factor: float = TARGET_SCALE) -> Column:
    """Build the regression label: the return times ``factor``, with nulls treated as 0."""
    return null_to_zero(returns) * factor


def strategy_return(allocation: Operand, returns: Operand) -> Column:
    """Compute the return on an allocation, excluding transaction costs and interest on cash."""
    return as_column(allocation) * as_column(returns)


def drawdown(equity: Operand, peak: Operand, signed: bool = False) -> Column:
    """Compute the drawdown as a fraction of the peak: positive by default, negative when ``signed``."""
    equity, peak = as_column(equity), as_column(peak)
    if signed:
        return F.try_divide(equity - peak, peak)
    return 1 - equity / F.greatest(peak, F.lit(PEAK_FLOOR))
