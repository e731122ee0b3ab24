"""Tests for published outputs and stored tables across reruns, interruptions and duplicate batches."""

from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pytest

from tests.building import make_arrow_table, append_to_table
from tests.comparing import assert_same_rows, to_sorted_pandas, run_sql
from tidewick.columns import DAY_KEY, TARGET
from tidewick.plans import factor_files_sql
from tidewick.plans.factor_files import factor_history_upsert, factor_onboarding_job
from tidewick.plans.simple_strategies import saved_model_scoring
from tidewick.sources.commits import VersionedOutput, publish
from tidewick.sources.tables import read_table
from tidewick.workspace import CHECKPOINT_DIR_CONF, make_temp_path, get_checkpoint_dir


def test_only_completed_run_becomes_current_version(spark, tmp_path):
    output = VersionedOutput(spark, str(tmp_path))
    version_dirs = []

    def run(stop: bool = False) -> None:
        with publish(spark, str(tmp_path), "unused") as version_dir:
            Path(version_dir).mkdir()
            version_dirs.append(version_dir)
            if stop:
                raise KeyboardInterrupt

    run()
    with pytest.raises(KeyboardInterrupt):
        run(stop=True)
    assert (output.current(), output.superseded()) == (version_dirs[0], [])
    run()
    assert (output.folders(), output.superseded()) == (
        version_dirs[2:],
        version_dirs[:2],
    )


def test_second_concurrent_commit_fails(spark, tmp_path):
    output = VersionedOutput(spark, str(tmp_path))
    with pytest.raises(
        FileExistsError
    ), output.commit(), output.commit() as first_committed_dir:
        pass
    assert output.current() == first_committed_dir


def test_cluster_uses_configured_checkpoint_dir_without_local_fallback():
    cluster_spark = Mock(
        **{
            "sparkContext.master": "yarn",
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_spark.conf = {CHECKPOINT_DIR_CONF: "hdfs:///shared/"}
    assert make_temp_path(cluster_spark, "job").startswith("hdfs:///shared/job-")
    cluster_spark.sparkContext.setCheckpointDir.assert_called_once_with(
        "hdfs:///shared/"
    )

    cluster_spark.conf = {}
    with pytest.raises(ValueError, match=CHECKPOINT_DIR_CONF):
        get_checkpoint_dir(cluster_spark)


def test_current_returns_latest_commit(spark, tmp_path):
    output = VersionedOutput(spark, str(tmp_path))
    for _ in range(10):
        with output.commit() as version_dir:
            pass
        assert output.current() == version_dir


def test_upsert_is_order_independent_and_idempotent(
    spark, awkward_rows, awkward_dir, tmp_path
):
    data_dir = append_to_table(
        tmp_path, "factor_history", awkward_rows["factor_history"]
    )
    store_dir = str(tmp_path / "store")
    first_file_id = min(row["file_id"] for row in awkward_rows["factor_files"])
    for is_first in (False, True):
        batch_rows = [
            row
            for row in awkward_rows["factor_files"]
            if (row["file_id"] == first_file_id) == is_first
        ]
        append_to_table(tmp_path, "factor_files", batch_rows)
        merged_df = factor_history_upsert(spark, data_dir, store_dir)
    assert_same_rows(merged_df, run_sql(factor_files_sql.MERGED_HISTORY, awkward_dir))


def append_factor_files(data_dir: Path, *csv_texts: str) -> str:
    rows = [
        {"file_id": file_id, "series_id": 1, "csv_text": csv_text}
        for file_id, csv_text in enumerate(csv_texts)
    ]
    return append_to_table(data_dir, "factor_files", rows * 2)


def test_extra_history_factors_are_merged_and_scored(spark, tmp_path):
    history_rows = [
        {"row_id": day, "series_id": 1, "date_id": day, "m1": day, TARGET: day / 1000}
        for day in range(5)
    ]
    append_to_table(
        tmp_path,
        "factor_history",
        make_arrow_table("factor_history", history_rows).rename_columns({"m1": "M40"}),
    )
    data_dir = append_factor_files(tmp_path, f"date_id,M40,{TARGET}\n9,7,0\n")
    assert to_sorted_pandas(factor_history_upsert(spark, data_dir), "date_id")[
        "m40"
    ].tolist() == [0, 1, 2, 3, 4, 7]
    assert saved_model_scoring(
        spark, data_dir
    ).first().predicted_return == pytest.approx(0.007)


def test_onboarding_keeps_new_factors_from_latest_records_and_refits(spark, tmp_path):
    history_rows = [
        {
            "row_id": day,
            "series_id": 1,
            "date_id": day,
            "m1": day,
            TARGET: day % 2 / 100,
        }
        for day in range(4)
    ]
    append_to_table(tmp_path, "factor_history", history_rows)
    superseded_csv = f"date_id,S9,{TARGET}\n3,1,0\n"
    latest_csv = f"M4,date_id,m10,T1,x1,{TARGET}\n2,3,5,,1,0.02\n,-1,1,n/a,1,0\n"
    scored_pdf = to_sorted_pandas(
        factor_onboarding_job(
            spark, append_factor_files(tmp_path, superseded_csv, latest_csv)
        ),
        *DAY_KEY,
    )
    assert scored_pdf["new_factors"].tolist() == ["m10", "", "", "", "m10,m4"]
    assert scored_pdf["file_id"].fillna(-1).tolist() == [1, -1, -1, -1, 1] and set(
        scored_pdf["n_factors"]
    ) == {20}
    design_matrix = np.array(
        [[1, 0, 0, 1], [1, 0, 0, 0], [1, 1, 0, 0], [1, 2, 0, 0], [1, 0, 2, 5]]
    )
    expected = design_matrix @ np.linalg.lstsq(design_matrix, [0, 0, 0.01, 0, 0.02])[0]
    np.testing.assert_allclose(
        scored_pdf["allocation"], np.clip(1 + 50 * expected, 0, 2)
    )
