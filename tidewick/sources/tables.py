"""Input table schemas, and loaders that deduplicate each table to its latest records.

Each table is a Parquet file or directory at ``<data_dir>/<name>.parquet``. Its first column is an ID assigned at
ingestion: a higher ID is a later version, and rows with the same ID are duplicates.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidewick.columns import (
    BAR_KEY,
    CANDLE_FIELDS,
    DAY_KEY,
    FACTORS,
    LAGGED_OUTCOMES,
    OUTCOMES,
    get_factor_columns,
)
from tidewick.operators.bars import records_to_bars
from tidewick.operators.mixed_series import choose_series_strategy
from tidewick.operators.selection import (
    cast_numeric,
    lowercase_column_names,
    require_columns,
)
from tidewick.operators.series import Series
from tidewick.operators.versions import keep_latest
from tidewick.sources.factor_csv import parse_typed_records, get_latest_valid_records


def _double_columns_ddl(names: Iterable[str]) -> str:
    return ", ".join(f"{name} DOUBLE" for name in names)


_FACTOR_DAY_SCHEMA = f"row_id BIGINT, series_id BIGINT, date_id BIGINT, d1 INT, d2 INT, {_double_columns_ddl(FACTORS[2:])}, regime STRING"

SCHEMAS = {
    "candles": (
        f"arrival_id BIGINT, market STRING, candle_date_time_kst STRING, {_double_columns_ddl(CANDLE_FIELDS)}, "
        "fetched_at TIMESTAMP"
    ),
    "candle_pages": (
        "page_id BIGINT, market STRING, cursor_to STRING, status_code INT, body STRING, fetched_at TIMESTAMP"
    ),
    "candle_forecasts": "forecast_id BIGINT, market STRING, date_kst DATE, p_up DOUBLE, r_hat DOUBLE",
    "factor_history": f"{_FACTOR_DAY_SCHEMA}, {_double_columns_ddl(OUTCOMES)}",
    "scoring_rows": f"{_FACTOR_DAY_SCHEMA}, is_scored BOOLEAN, {_double_columns_ddl(LAGGED_OUTCOMES)}, received_at TIMESTAMP",
    "factor_files": "file_id BIGINT, series_id BIGINT, file_name STRING, csv_text STRING, landed_at TIMESTAMP",
    "factor_forecasts": (
        "forecast_id BIGINT, series_id BIGINT, date_id BIGINT, p_up DOUBLE, boosted_pred DOUBLE, deep_pred DOUBLE"
    ),
    "backtest_requests": (
        "request_id BIGINT, market STRING, start_date DATE, end_date DATE, model STRING, test_days INT, "
        "annualization INT"
    ),
    "blend_settings": (
        "setting_id BIGINT, dead_zone DOUBLE, gain DOUBLE, w_classifier DOUBLE, w_boosted DOUBLE, w_deep DOUBLE"
    ),
}


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return the Parquet path of an input table."""
    return f"{data_dir.rstrip('/')}/{table_name}.parquet"


def read_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    schema: str | None = None,
    optional: Sequence[str] = (),
) -> DataFrame:
    """Read a table with an explicit schema, defaulting to its entry in ``SCHEMAS``.

    A missing column raises an error instead of being filled with nulls. Missing ``optional`` columns are omitted.
    """
    path = get_table_path(data_dir, table_name)
    expected_schema = StructType.fromDDL(schema or SCHEMAS[table_name])
    required_cols = [
        column for column in expected_schema.names if column not in optional
    ]
    df = require_columns(
        lowercase_column_names(spark.read.parquet(path)), required_cols
    )
    return spark.read.schema(
        StructType([field for field in expected_schema if field.name in df.columns])
    ).parquet(path)


def read_factor_rows(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a factor table with an inferred schema and lowercase column names."""
    return require_columns(
        lowercase_column_names(
            spark.read.parquet(get_table_path(data_dir, table_name))
        ),
        ("row_id", *DAY_KEY),
    )


def cast_factor_columns(df: DataFrame) -> DataFrame:
    """Cast all factor and outcome columns to finite doubles."""
    outcome_cols = [
        name for name in (*OUTCOMES, *LAGGED_OUTCOMES) if name in df.columns
    ]
    return cast_numeric(df, get_factor_columns(df.columns) + outcome_cols)


def deduplicate_factor_rows(df: DataFrame) -> DataFrame:
    """Cast factor and outcome columns and keep the latest record per series and day."""
    return keep_latest(cast_factor_columns(df), DAY_KEY, "row_id")


def load_history(
    spark: SparkSession, data_dir: str, strict_cols: Sequence[str] = ()
) -> DataFrame:
    """Load the deduplicated training history. Non-numeric strings become null, or raise an error in ``strict_cols``."""
    df = read_factor_rows(spark, data_dir, "factor_history")
    if cols_to_validate := [name for name in strict_cols if name in df.columns]:
        df = cast_numeric(df, cols_to_validate, strict=True)
    return deduplicate_factor_rows(df)


def load_scoring_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the deduplicated scoring rows that need an allocation."""
    return deduplicate_factor_rows(read_factor_rows(spark, data_dir, "scoring_rows"))


def load_delivered_days(
    spark: SparkSession, data_dir: str, factors: Sequence[str] = FACTORS
) -> DataFrame:
    """Parse the delivered CSV files into one typed row per file and day, with a column for each of ``factors``."""
    return get_latest_valid_records(
        parse_typed_records(read_table(spark, data_dir, "factor_files"), factors)
    )


def load_factor_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest forecast per series and day. Predictions from failed models are null."""
    forecasts_df = cast_numeric(
        read_table(spark, data_dir, "factor_forecasts"),
        ("p_up", "boosted_pred", "deep_pred"),
    )
    return keep_latest(forecasts_df, DAY_KEY, "forecast_id")


def load_history_with_forecasts(
    spark: SparkSession, data_dir: str, how: str = "left"
) -> DataFrame:
    """Join the training history to its forecasts. Both sides are already partitioned by the join key."""
    return load_history(spark, data_dir).join(
        load_factor_forecasts(spark, data_dir), list(DAY_KEY), how
    )


def choose_factor_series_strategy(
    spark: SparkSession, data_dir: str, with_scoring: bool = False
) -> Series:
    """Choose the execution strategy for ordered operations on the history, optionally including the scoring rows.

    A factor series has no bound on its ``date_id`` range, so series sizes are measured from the data.
    """
    table_names = (
        ("factor_history", "scoring_rows") if with_scoring else ("factor_history",)
    )
    key_reader = spark.read.schema("series_id BIGINT, date_id BIGINT")
    keys_df = key_reader.parquet(get_table_path(data_dir, table_names[0]))
    for name in table_names[1:]:
        keys_df = keys_df.unionByName(
            key_reader.parquet(get_table_path(data_dir, name)), allowMissingColumns=True
        )
    return choose_series_strategy(keys_df, *DAY_KEY)


def load_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the candle records as one bar per market and day."""
    return records_to_bars(read_table(spark, data_dir, "candles"))


def load_candle_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest forecast per market and day. Predictions from failed models are null."""
    forecasts_df = cast_numeric(
        read_table(spark, data_dir, "candle_forecasts"), ("p_up", "r_hat")
    )
    return keep_latest(forecasts_df, BAR_KEY, "forecast_id")


def load_bars_with_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-join bars to their forecasts. Both sides are already partitioned by the join key."""
    return load_bars(spark, data_dir).join(
        load_candle_forecasts(spark, data_dir), list(BAR_KEY), "left"
    )
