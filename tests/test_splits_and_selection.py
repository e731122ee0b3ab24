"""Tests for data splits, order statistics, approximate quantiles, risk limits and column selection."""

from datetime import date

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import SparkRuntimeException

from tests.building import append_to_table
from tests.comparing import assert_same_rows, read_latest_days, to_sorted_pandas
from tidewick.columns import FACTORS
from tidewick.operators import selection
from tidewick.operators.factor_features import (
    LEAN_FEATURES,
    MODEL_FEATURES,
    SCREENING_FEATURES,
    with_factor_features,
)
from tidewick.operators.series import Series
from tidewick.operators.splits import with_fold_blocks
from tidewick.operators.sweeps import cross_join_param_grid
from tidewick.plans.factor_preparation import approx_median_fills
from tidewick.plans.factor_splits import split_random
from tidewick.sources.tables import load_history

FACTOR_SERIES = Series(("series_id",), ("date_id",))


def test_random_split_holds_out_20_percent_uniformly(spark, medium_dir):
    split = to_sorted_pandas(split_random(spark, medium_dir), "date_id", "series_id")
    is_validation = split["split"] == "validation"
    assert (
        set(split["n_days"])
        == {len(split)}
        == {len(read_latest_days(medium_dir, "factor_history"))}
    )
    assert set(split["n_validation"]) == {is_validation.sum()} == {-(-len(split) // 5)}
    assert [
        chunk.mean() for chunk in np.array_split(is_validation.to_numpy(), 4)
    ] == pytest.approx([0.2] * 4, abs=0.04)


def test_random_split_depends_only_on_seed_and_keys(
    spark, awkward_rows, awkward_dir, tmp_path
):
    rows_by_key = {
        (row["series_id"], row["date_id"]): row | {"m1": 0.0}
        for row in awkward_rows["factor_history"]
    }
    modified_dir = append_to_table(
        tmp_path, "factor_history", list(rows_by_key.values())
    )
    assert_same_rows(
        split_random(spark, modified_dir), split_random(spark, awkward_dir)
    )
    assert (
        not split_random(spark, modified_dir, seed=1)
        .exceptAll(split_random(spark, modified_dir))
        .isEmpty()
    )


def test_fold_block_boundaries_for_800_days(spark):
    blocks = to_sorted_pandas(
        with_fold_blocks(
            spark.range(800).selectExpr("1 AS series_id", "id AS date_id"),
            FACTOR_SERIES,
        ),
        "date_id",
    )
    assert blocks.groupby("block")["date_id"].min().tolist() == [
        0,
        135,
        268,
        401,
        534,
        667,
    ]


@pytest.mark.parametrize("tables", ["awkward_dir", "medium_dir"])
def test_approximate_medians_are_within_rank_error_bound(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    history = read_latest_days(data_dir, "factor_history")
    fills = to_sorted_pandas(approx_median_fills(spark, data_dir), "factor")
    assert fills["factor"].tolist() == list(FACTORS)
    for fill in fills.itertuples():
        values = history[fill.factor].dropna()
        assert (fill.n_values, fill.n_null) == (len(values), len(history) - len(values))
        assert np.isnan(fill.approx_median) == values.empty
        assert (
            max(
                (values < fill.approx_median).sum(), (values > fill.approx_median).sum()
            )
            <= 0.501 * len(values) + 1
        )


def test_param_grid_above_inline_limit_matches_inlined_result(spark):
    df = spark.range(30)
    grid_df = spark.range(7).selectExpr("id AS setting_id", "id / 3 AS gain")
    joined_df = cross_join_param_grid(df, grid_df, max_inline=3)
    assert joined_df.count() == 30 * 7
    assert_same_rows(joined_df, cross_join_param_grid(df, grid_df))


def test_column_selection(spark):
    rows = [(1, 1.0, None, "a", 1), (2, None, None, "b", 0)]
    df = spark.createDataFrame(
        rows, "date_id int, m1 double, e1 float, tag string, d1 int"
    )
    assert selection.get_columns_excluding(df, ["date_id", "absent"]) == [
        "m1",
        "e1",
        "tag",
        "d1",
    ]
    assert selection.get_numeric_columns(df) == ["m1", "e1", "d1"]
    assert selection.get_columns_with_prefix(["m1", "M2", "d1"]) == ["m1"]
    assert selection.find_dense_columns(df, ["m1", "e1", "d1"]) == ["m1", "d1"]
    assert selection.find_dense_columns(df, ["m1", "e1", "d1"], keep_equal=False) == [
        "d1"
    ]
    assert selection.align_schema(df, ["d1", "v9"], fill=0).collect() == [
        (1.0, 0.0),
        (0.0, 0.0),
    ]
    with pytest.raises(ValueError, match="no numeric feature"):
        selection.get_numeric_columns(df.select("date_id", "tag"))
    with pytest.raises(ValueError, match="after the end"):
        selection.filter_date_range(df, "date_id", date(2025, 1, 2), date(2025, 1, 1))


def test_non_numeric_text_casts_to_null_or_raises_when_strict(spark):
    df = spark.createDataFrame([(" 1.5",), ("NaN",), (None,), ("n/a",)], "m1 string")
    assert [row.m1 for row in selection.cast_numeric(df, ["m1"]).collect()] == [
        1.5,
        None,
        None,
        None,
    ]
    with pytest.raises(SparkRuntimeException, match="not a number: n/a"):
        selection.cast_numeric(df, ["m1"], strict=True).collect()


def test_feature_set_sizes_and_missing_input_columns(spark, small_dir):
    history_df = load_history(spark, small_dir)
    sizes = [
        len(features.names(history_df.columns))
        for features in (MODEL_FEATURES, SCREENING_FEATURES, LEAN_FEATURES)
    ]
    assert sizes == [113, 110, 97]

    features_df = with_factor_features(
        history_df.selectExpr(
            "series_id", "date_id", "m1", "e2", "v1 AS t1", "v2 AS t2"
        ),
        FACTOR_SERIES,
    )
    assert {"m1_ema_10", "t1_lag_5", "t1_div_t2"} <= set(features_df.columns)
    assert not {"m1_div_m2", "e1_lag_1", "lagged_forward_returns"} & set(
        features_df.columns
    )
    assert features_df.count() == history_df.count()
