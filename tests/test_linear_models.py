"""Test the linear model jobs against a NumPy least-squares fit on the full table."""

import numpy as np
import pandas as pd
import pytest

from tests.building import make_arrow_table, append_to_table
from tests.comparing import read_latest_days, to_sorted_pandas, run_sql
from tidewick.columns import DAY_KEY, FACTORS, TARGET
from tidewick.models.folds import FoldResult, best_fold
from tidewick.plans import factor_files_sql, simple_strategies


def inputs(pdf: pd.DataFrame) -> np.ndarray:
    return pdf.reindex(columns=FACTORS).fillna(0).to_numpy(float)


def fit_least_squares(train_pdf: pd.DataFrame):
    """Fit OLS on standardized factors and return ``[intercept, *coefficients]`` and a prediction function."""
    x = inputs(train_pdf)
    y = train_pdf[TARGET].fillna(0).to_numpy()
    is_constant = np.ptp(x, axis=0) == 0
    means = np.where(is_constant, x[0], x.mean(axis=0))
    scales = np.where(is_constant, 1, x.std(axis=0))
    coefficients = np.linalg.pinv((x - means) / scales, rcond=1e-6) @ (y - y.mean())
    return [y.mean(), *coefficients], lambda scoring_pdf: y.mean() + (
        inputs(scoring_pdf) - means
    ) / scales @ coefficients


def assert_close(actual, expected):
    np.testing.assert_allclose(actual, expected, rtol=1e-9, atol=1e-10)


@pytest.fixture(params=["awkward_dir", "medium_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_pooled_allocations(spark, data_dir):
    _, predict = fit_least_squares(read_latest_days(data_dir, "factor_history"))
    expected = predict(read_latest_days(data_dir, "scoring_rows"))
    result = to_sorted_pandas(
        simple_strategies.linear_allocation_job(spark, data_dir), *DAY_KEY
    )
    assert_close(result["predicted_return"], expected)
    assert_close(result["allocation"], np.clip(1 + 50 * expected, 0, 2))


def test_fits_coefficients_for_all_series_including_short_and_collinear(
    spark, data_dir
):
    coefficients = to_sorted_pandas(
        simple_strategies.linear_coefficients(spark, data_dir)
    ).set_index(["series_id", "term"])
    history = read_latest_days(data_dir, "factor_history")
    assert len(coefficients) == 19 * history["series_id"].nunique()
    for series_id, series_history in history.groupby("series_id"):
        terms = coefficients.loc[series_id].loc[["intercept", *FACTORS]]
        assert set(terms["n_days"]) == {len(series_history)}
        assert_close(terms["coefficient"], fit_least_squares(series_history)[0])


def test_fits_factor_near_max_double_without_overflow(spark, tmp_path):
    rows = [
        {
            "row_id": 10 * series_id + day,
            "series_id": series_id,
            "date_id": day,
            "m1": scale * (day % 3),
            TARGET: day**0.5,
        }
        for series_id, scale in enumerate([1.0, 8e307])
        for day in range(9)
    ]
    coefficients_df = simple_strategies.linear_coefficients(
        spark, append_to_table(tmp_path, "factor_history", rows)
    )
    unit_scale_coef, large_scale_coef = to_sorted_pandas(
        coefficients_df.where("term = 'm1'"), "series_id"
    )["coefficient"]
    assert large_scale_coef == pytest.approx(unit_scale_coef) != 0


def test_walk_forward_scores(spark, data_dir):
    history = read_latest_days(data_dir, "factor_history")
    by_series = history.groupby("series_id")["date_id"]
    length = by_series.transform("size")
    position = by_series.cumcount()
    report = to_sorted_pandas(
        simple_strategies.walk_forward_linear_cv(spark, data_dir), "fold"
    )
    for fold in report.itertuples():
        start = length - (6 - fold.fold) * (length // 6)
        train = history[(length >= 6) & (position < start)]
        validation = history[(position >= start) & (position < start + length // 6)]
        predicted = fit_least_squares(train)[1](validation)
        actual = validation[TARGET].fillna(0)
        assert (fold.n_train, fold.n_validation) == (len(train), len(validation))
        assert_close(fold.score, np.corrcoef(predicted, actual)[0, 1])
        assert_close(fold.rmse, np.sqrt(np.mean((predicted - actual) ** 2)))
    assert report.index[report["is_best"]].tolist() == [report["score"].idxmax()]


def test_best_fold_prefers_earliest_on_tie_and_ignores_unscored_folds():
    assert (
        best_fold(
            [FoldResult(1, 0, 0), FoldResult(2, 1, 1, -0.5), FoldResult(3, 1, 1, -0.5)]
        )
        == 2
    )
    assert best_fold([FoldResult(1, 0, 0)]) is None


def test_saved_model_scores_files_without_history(
    spark, awkward_rows, awkward_dir, tmp_path
):
    model_dir = str(tmp_path / "model")
    simple_strategies.saved_model_scoring(spark, awkward_dir, model_dir)
    files_only_dir = append_to_table(
        tmp_path, "factor_files", awkward_rows["factor_files"]
    )
    predictions = to_sorted_pandas(
        simple_strategies.saved_model_scoring(spark, files_only_dir, model_dir),
        "file_id",
        "date_id",
    )

    scoring_pdf = (
        run_sql(factor_files_sql.DELIVERED_DAYS, files_only_dir)
        .to_pandas()
        .sort_values(["file_id", "date_id"])
    )
    assert_close(
        predictions["predicted_return"],
        fit_least_squares(read_latest_days(awkward_dir, "factor_history"))[1](
            scoring_pdf
        ),
    )
    assert (
        predictions["n_defaulted"].tolist()
        == scoring_pdf[list(FACTORS)].isna().sum(axis=1).tolist()
    )


def test_missing_scoring_columns_default_to_zero(spark, awkward_rows, tmp_path):
    append_to_table(tmp_path, "factor_history", awkward_rows["factor_history"])
    data_dir = append_to_table(
        tmp_path,
        "scoring_rows",
        make_arrow_table("scoring_rows", awkward_rows["scoring_rows"]).drop(["m1"]),
    )
    _, predict = fit_least_squares(read_latest_days(data_dir, "factor_history"))
    result = to_sorted_pandas(
        simple_strategies.linear_allocation_job(spark, data_dir), *DAY_KEY
    )
    assert_close(
        result["predicted_return"], predict(read_latest_days(data_dir, "scoring_rows"))
    )
