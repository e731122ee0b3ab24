"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = " \t\n\v\f\r"


def null_to_empty(text: Column | str) -> Column:
    """Replace null text with the empty string."""
    return F.coalesce(text, F.lit(""))


def document_key() -> Column:
    """Build a non-null key for joining results back to their rows. It distinguishes texts that share an id."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(null_to_empty("text")).alias("text_hash"),
    )


def unused_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``, ignoring case."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add every field of ``struct_col`` as a top-level column, evaluating the struct once."""
    temp_name = unused_column_name(df, "result")
    with_struct = df.withColumn(temp_name, struct_col)
    fields = with_struct.schema[temp_name].dataType.names
    return with_struct.withColumns(
        {field: F.col(temp_name)[field] for field in fields}
    ).drop(temp_name)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark does not eliminate common subexpressions inside higher-order functions, so ``body`` runs as the finish
    function of an aggregate over an empty array. Indexing a transformed single-element array would be several times
    slower, because Spark would recompute the data type of ``body`` for every value.
    """
    return F.aggregate(F.array(), value, lambda acc, _: acc, lambda acc: body(acc))
