"""Expressions for candle dates and day indexes, all independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewick.functions.numeric import Operand, as_column

# Matches exactly yyyy-MM-ddTHH:mm:ss. Validating the calendar date is left to the cast.
LOCAL_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"

BASE_DATE = date(2000, 1, 1)


def candle_date(local_time: Operand) -> Column:
    """Extract the date without time zone conversion; null unless the input is a valid ``yyyy-MM-ddTHH:mm:ss``."""
    text = as_column(local_time)
    return F.when(
        text.rlike(LOCAL_TIME_PATTERN), F.substring(text, 1, 10).try_cast("date")
    )


def day_of_cycle(date_id: Operand, period: int = 5) -> Column:
    """Return ``date_id`` modulo ``period``, always non-negative. This is a position in a cycle, not a weekday."""
    return F.pmod(as_column(date_id), F.lit(period)).cast("int")


def index_to_date(date_id: Operand, origin: date = BASE_DATE) -> Column:
    """Return the date ``date_id`` days after ``origin``; null outside the years 1 to 9999."""
    days = as_column(date_id)
    in_range = days.between((date.min - origin).days, (date.max - origin).days)
    return F.when(in_range, F.date_add(F.lit(origin), days.try_cast("int")))
