"""Column names shared across the library."""

import re

# Maps the numeric fields of a raw candle to their daily bar column names.
CANDLE_FIELDS = {
    "opening_price": "open",
    "high_price": "high",
    "low_price": "low",
    "trade_price": "close",
    "candle_acc_trade_volume": "volume",
    "candle_acc_trade_price": "value",
}
CANDLE_TIME = "candle_date_time_kst"
BAR_KEY = ("market", "date_kst")
BAR_VALUES = tuple(CANDLE_FIELDS.values())

DAY_KEY = ("series_id", "date_id")
FACTORS = (
    "d1",
    "d2",
    "e1",
    "e2",
    "e3",
    "i1",
    "i2",
    "m1",
    "m2",
    "m3",
    "p1",
    "p2",
    "p3",
    "s1",
    "s2",
    "v1",
    "v2",
    "v3",
)

# A family prefix (flags, economy, interest, market, price, sentiment, trend, volatility) followed by a number.
FACTOR_PATTERN = "[deimpstv][0-9]+"

BENCHMARK = "forward_returns"
TARGET = "market_forward_excess_returns"
OUTCOMES = (BENCHMARK, "risk_free_rate", TARGET)
LAGGED_OUTCOMES = tuple(f"lagged_{name}" for name in OUTCOMES)

# Never used as model features: ID columns, and same-day outcomes that would leak the target.
NON_FEATURES = ("row_id", "id", "date_id", *OUTCOMES)


def get_factor_columns(columns: list[str]) -> list[str]:
    """Return the factor column names in ``columns``, preserving their order."""
    return [name for name in columns if re.fullmatch(FACTOR_PATTERN, name)]


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier.

    Operators on wide tables build their expressions as SQL strings, which takes one JVM call per column
    instead of the dozens needed by the Column API.
    """
    return "`" + name.replace("`", "``") + "`"
