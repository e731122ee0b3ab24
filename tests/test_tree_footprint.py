"""Tests for disk usage and concurrency when fitting the shared tree models."""

from dataclasses import replace
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.regression import RandomForestRegressor
from tidewick.columns import TARGET
from tidewick.workspace import checkpoint_df, get_checkpoint_dir, zip_dataframes

FEATURE_NAMES = [f"m{i}" for i in range(1, 41)]


@pytest.fixture(scope="module")
def days(spark):
    pdf = pd.DataFrame(
        np.random.default_rng(0).normal(size=(600, len(FEATURE_NAMES))),
        columns=FEATURE_NAMES,
    )
    return spark.createDataFrame(
        pdf.assign(series_id=1, date_id=pdf.index, **{TARGET: pdf["m1"]})
    )


@pytest.fixture
def forests(monkeypatch) -> list[RandomForestRegressor]:
    """Record the estimator used in each ``RandomForestRegressor.fit`` call."""
    estimators = []
    original_fit = RandomForestRegressor.fit

    def spy_fit(estimator, df):
        estimators.append(estimator)
        return original_fit(estimator, df)

    monkeypatch.setattr(RandomForestRegressor, "fit", spy_fit)
    return estimators


def forecasts(model, df):
    return model.predict(df, "forecast").select("date_id", "forecast")


def list_checkpoint_files(spark) -> set[Path]:
    get_checkpoint_dir(spark)
    return set(
        Path(urlparse(spark.sparkContext.getCheckpointDir()).path).glob("rdd-*/part-*")
    )


def test_zip_dataframes_aligns_rows_by_position(spark):
    left_df = checkpoint_df(spark.range(500).repartition(7, "id"))
    zipped_df = zip_dataframes(
        left_df, checkpoint_df(left_df.selectExpr("-id AS negated"))
    )
    assert sorted(zipped_df.where("id % 2 = 0").collect()) == [
        (i, -i) for i in range(0, 500, 2)
    ]
