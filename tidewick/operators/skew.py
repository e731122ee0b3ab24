"""Salted and broadcast joins for skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewick.workspace import SizedDataFrame, get_shuffle_partitions


def hash_salt(df: DataFrame, *columns: str) -> Column:
    """Hash ``columns`` to a deterministic, uniformly distributed salt in ``[0, shuffle partitions)``."""
    return F.pmod(
        F.xxhash64(*columns), F.lit(get_shuffle_partitions(df.sparkSession))
    ).cast("int")


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt: Column,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` with ``lookup``, distributing the rows of each join key across tasks by ``salt``.

    A lookup row is replicated only for the salts that occur with its key, so a key with one row gets one copy. ``df``
    is read twice.
    """
    salted_df = df.withColumn("_salt", salt)
    replicated_df = salted_df.select(*keys, "_salt").distinct().join(lookup, list(keys))
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def join_lookup(
    df: DataFrame, lookup: SizedDataFrame, key: str, salt_by: str, how: str = "inner"
) -> DataFrame:
    """Join a lookup table with one row per ``key``. Broadcast it if it fits; otherwise salt the join on ``salt_by``."""
    if lookup.fits_broadcast:
        return df.join(lookup.for_join, key, how)
    return salted_join(df, lookup.rows, [key], hash_salt(df, salt_by), how)
