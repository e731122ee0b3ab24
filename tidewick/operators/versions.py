"""Deduplication of repeated and restated rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewick.columns import quoted


def keep_latest(df: DataFrame, keys: Sequence[str], *version_cols: str) -> DataFrame:
    """Deduplicate on ``keys``, keeping the entire row with the greatest ``version_cols``, including its nulls.

    Rows with the same key and version must be exact duplicates. This uses an aggregate rather than a ranking window,
    so each input partition sends at most one row per key to the shuffle, however many versions a hot key has.
    """
    value_cols = [quoted(name) for name in df.columns if name not in keys]
    grouped = df.groupBy(*keys)
    if len(version_cols) == 1:
        # One aggregate per column keeps hash aggregation and lets Spark prune unused columns at the scan.
        return grouped.agg(
            *(
                F.expr(f"max_by({name}, {quoted(version_cols[0])}) AS {name}")
                for name in value_cols
            )
        )
    latest_row = F.max_by(
        F.expr(f"struct({', '.join(value_cols)})"), F.struct(*version_cols)
    )
    return grouped.agg(latest_row.alias("_winner")).select(*keys, "_winner.*")
