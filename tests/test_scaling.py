"""Test physical plan structure and how skewed market data is distributed across tasks."""

import re
from datetime import date, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.building import make_candle, append_to_table
from tidewick.operators.long_series import LongSeries
from tidewick.operators.mixed_series import MixedSeries
from tidewick.operators.series import PresortedSeries, Series
from tidewick.operators.skew import hash_salt, salted_join
from tidewick.plans import (
    factor_files,
    forecast_allocations,
    polls,
)
from tidewick.sources.tables import choose_factor_series_strategy, load_delivered_days


@pytest.fixture(autouse=True)
def plan_as_for_large_tables(configure) -> None:
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.maxMetadataStringLength", 2000)


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def largest_task_share(df: DataFrame) -> float:
    partition_sizes = (
        df.withColumn("task", F.spark_partition_id())
        .toArrow()["task"]
        .value_counts()
        .field("counts")
        .to_pylist()
    )
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize(
    ("report", "shuffles", "python_steps"),
    [
        (factor_files.factor_csv_validation, 1, 0),
        (forecast_allocations.blend_settings_sweep, 3, 0),
        (forecast_allocations.strategy_comparison, 3, 0),
    ],
)
def test_plan_limits_shuffles_and_avoids_single_partition_cartesian_and_broadcast(
    spark, small_dir, plan_of, report, shuffles, python_steps
):
    plan = plan_of(report(spark, small_dir))
    assert plan.count("Exchange") == shuffles
    assert len(re.findall("InArrow|InPandas|EvalPython", plan)) == python_steps
    assert not re.search("SinglePartition|Cartesian|Broadcast", plan)


@pytest.mark.parametrize(
    "report", [polls.long_series_rolling, polls.long_series_drawdown]
)
def test_polls_are_shuffled_three_times_including_checkpointed_plans(
    spark, small_dir, plan_of, monkeypatch, report
):
    dataframe_cls, plans = type(spark.range(0)), []
    original_checkpoint = dataframe_cls.checkpoint
    monkeypatch.setattr(
        dataframe_cls,
        "checkpoint",
        lambda df: plans.append(plan_of(df)) or original_checkpoint(df),
    )
    plans.append(plan_of(report(spark, small_dir)))
    shuffle_inputs = re.findall(
        r"Exchange (?:hash|range)partitioning.*\n(?=(.*))", "\n".join(plans)
    )
    block_aggregates = [
        node
        for node in shuffle_inputs
        if re.search(r"Aggregate\(keys?=\[market#\d+, _block", node)
    ]
    assert len(shuffle_inputs) - len(block_aggregates) == 3


@pytest.mark.parametrize(
    "report",
    [
        load_delivered_days,
        factor_files.factor_csv_schema_inference,
        factor_files.factor_csv_validation,
    ],
)
def test_raw_csv_text_is_not_shuffled(spark, small_dir, capsys, report):
    report(spark, small_dir).explain("formatted")
    shuffle_inputs = re.findall(r"\) Exchange\nInput.*", capsys.readouterr().out)
    assert len(shuffle_inputs) == 1 and not re.search(
        "csv_text|records", shuffle_inputs[0]
    )


def test_detects_long_series_despite_small_file_size(spark, tmp_path):
    path = tmp_path / "factor_history.parquet"
    history = pa.table({"series_id": [7] * 200_000, "date_id": range(200_000)})
    pq.write_table(
        history, path, use_dictionary=False, column_encoding="DELTA_BINARY_PACKED"
    )
    series = choose_factor_series_strategy(spark, str(tmp_path))
    assert (
        path.stat().st_size < 10_000
        and isinstance(series, MixedSeries)
        and series.long_keys == (7,)
    )


@pytest.mark.parametrize(
    "report",
    [polls.long_series_rolling, polls.long_series_ewm, polls.long_series_drawdown],
)
def test_skewed_market_day_is_distributed_across_tasks(spark, tmp_path, report):
    day = date(2025, 1, 1)
    records = [make_candle("HOT", day, 1.0 + poll % 7) for poll in range(4500)]
    records += [
        make_candle(f"M{poll % 50}", day + timedelta(days=poll), 2.0)
        for poll in range(500)
    ]
    data_dir = append_to_table(
        tmp_path,
        "candles",
        [
            record | {"arrival_id": arrival_id}
            for arrival_id, record in enumerate(records)
        ],
    )
    series = LongSeries(
        polls.MARKET_POLLS.by, polls.MARKET_POLLS.order, tile_rows=100, blocks=48
    )
    assert largest_task_share(report(spark, data_dir, series)) < 0.3


def test_salted_join_distributes_hot_key_and_matches_unsalted_join(spark):
    skewed_df = spark.range(4000).selectExpr("id", "if(id < 3600, 0, id) AS key")
    lookup_df = spark.range(3800).selectExpr("id AS key", "-id AS value")
    joined_df = salted_join(
        skewed_df, lookup_df, ["key"], hash_salt(skewed_df, "id"), "left"
    )
    assert (
        largest_task_share(joined_df)
        < 0.5
        < largest_task_share(skewed_df.join(lookup_df, "key", "left"))
    )
    assert sorted(joined_df.collect()) == sorted(
        skewed_df.join(lookup_df, "key", "left").collect()
    )


def test_presorted_positions_and_medians_match_window_functions(spark):
    edge_cases_sql = "WHEN key = 5 OR t % 7 = 0 THEN NULL WHEN key = 6 OR t % 11 = 0 THEN double('nan') WHEN key = 8 THEN 1.7e308"
    keyed_df = spark.range(1500).selectExpr(
        "least(int(sqrt(id)), 30) AS key", "id AS t"
    )
    sorted_df = (
        keyed_df.selectExpr("*", f"CASE {edge_cases_sql} ELSE sin(t) END AS x")
        .repartition("key")
        .sortWithinPartitions("key", "t")
    )
    window_result, presorted_result = (
        sorted(
            map(
                str,
                series.with_medians(
                    series.numbered(sorted_df), {"middle": "x", "middle_t": "t"}
                ).collect(),
            )
        )
        for series in (Series(("key",), ("t",)), PresortedSeries(("key",), ("t",)))
    )
    assert presorted_result == window_result
