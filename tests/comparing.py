"""Helpers for order-insensitive table comparison and for running SQL against the input tables."""

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
                )
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that columns, types, nulls and rows match. Rows are aligned by sorting, with double columns last."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    order = [
        (field.name, "ascending")
        for field in sorted(actual.schema, key=lambda field: field.type == pa.float64())
    ]
    actual, expected = actual.sort_by(order), expected.sort_by(order)
    for name in actual.column_names:
        if actual[name].type == pa.float64():
            assert (
                actual[name].is_null().equals(expected[name].is_null())
            ), f"nulls differ in {name}"
            actual_values = actual[name].to_numpy()
            expected_values = expected[name].to_numpy()
            np.testing.assert_allclose(
                actual_values, expected_values, rtol=1e-9, atol=tolerance, err_msg=name
            )
        else:
            assert actual[name].equals(expected[name]), f"values differ in {name}"


def to_sorted_pandas(df: DataFrame, *order: str) -> pd.DataFrame:
    """Collect a small DataFrame to pandas, sorted by the ``order`` columns."""
    return df.toArrow().to_pandas().sort_values(list(order)).reset_index(drop=True)


def read_latest_days(data_dir: str, table_name: str) -> pd.DataFrame:
    """Read the latest factor row per series and date without Spark, sorted and with infinities replaced by NaN."""
    pdf = pd.read_parquet(f"{data_dir}/{table_name}.parquet").replace(
        [np.inf, -np.inf], np.nan
    )
    latest_pdf = pdf.sort_values("row_id").drop_duplicates(
        ["series_id", "date_id"], keep="last"
    )
    return latest_pdf.sort_values(["series_id", "date_id"]).reset_index(drop=True)


def pairwise_auc(is_up: np.ndarray, score: np.ndarray) -> float:
    """Compute the AUC by brute force over all pairs of a positive (up) row and a negative row."""
    is_up = np.asarray(is_up, dtype=bool)
    score = np.asarray(score)
    return float((np.sign(score[is_up][:, None] - score[~is_up]).mean() + 1) / 2)
