"""Test the files that jobs write in addition to the DataFrames they return."""

import json
from pathlib import Path

import pandas as pd
import pyarrow as pa
import pytest

from tests.building import append_to_table
from tests.comparing import assert_same_rows, read_latest_days, run_sql
from tidewick.columns import DAY_KEY, FACTORS
from tidewick.operators.imputation import standardize
from tidewick.operators.series import FACTOR_DAYS
from tidewick.plans import (
    factor_files,
    factor_files_sql,
    factor_preparation,
    screening,
    screening_sql,
    simple_strategies,
)
from tidewick.sources.commits import VersionedOutput
from tidewick.sources.tables import load_history


@pytest.fixture
def run(spark, awkward_dir, tmp_path):
    """Return a helper that runs a job and returns its result and published output directory."""

    def run_job(job, data_dir: str = awkward_dir):
        result_df = job(spark, data_dir, str(tmp_path / "output"))
        return result_df, Path(
            VersionedOutput(spark, str(tmp_path / "output")).current()
        )

    return run_job


@pytest.mark.parametrize(
    ("job", "name", "sql"),
    [
        pytest.param(
            factor_files.factor_csv_ingest,
            "rejected",
            factor_files_sql.REJECTED_FACTOR_RECORDS,
            id="ingest",
        ),
        pytest.param(
            screening.feature_screening_job,
            "families",
            screening_sql.FAMILY_CORRELATION,
            id="screening",
        ),
    ],
)
def test_side_output_matches_sql(spark, run, awkward_dir, job, name, sql):
    assert_same_rows(
        spark.read.parquet(str(run(job)[1] / name)), run_sql(sql, awkward_dir)
    )


def test_saves_training_means(run, awkward_dir):
    saved_means = (
        pd.read_parquet(run(factor_preparation.impute_mean)[1] / "means")
        .set_index("series_id")
        .sort_index()
    )
    expected_means = (
        read_latest_days(awkward_dir, "factor_history")
        .groupby("series_id")[list(FACTORS)]
        .mean()
    )
    pd.testing.assert_frame_equal(saved_means, expected_means.add_suffix("_fill"))


def test_saved_scaling_parameters_reproduce_output(spark, run, awkward_dir):
    scaled_df, output_dir = run(factor_preparation.standardize_factors)
    reproduced_df = standardize(
        load_history(spark, awkward_dir),
        spark.read.parquet(f"{output_dir}/scaling"),
        FACTOR_DAYS,
        FACTORS,
    )
    assert_same_rows(
        reproduced_df.select(*DAY_KEY, *FACTORS), scaled_df.drop("is_train")
    )


def test_momentum_rerun_replaces_allocations_using_fallback_columns(run, tmp_path):
    run(simple_strategies.momentum_allocation_job)
    scoring_data = dict.fromkeys(("row_id", *DAY_KEY), [1]) | {
        "lagged_forward_returns": [0.011],
        "risk_free_rate": [0.001],
    }
    _, output_dir = run(
        simple_strategies.momentum_allocation_job,
        append_to_table(tmp_path, "scoring_rows", pa.table(scoring_data)),
    )
    assert pd.read_parquet(output_dir / "allocations")[
        "allocation"
    ].tolist() == pytest.approx([1.5])
