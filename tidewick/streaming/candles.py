"""Streaming jobs that update bar and feature tables from candles. Rerun a job with the same ``state_dir`` to resume."""

from pyspark.sql import DataFrame, SparkSession

from tidewick.columns import BAR_KEY, BAR_VALUES
from tidewick.operators.bars import records_to_bars
from tidewick.operators.candle_features import CANDLE_FEATURES, with_candle_features
from tidewick.operators.series import MARKET_DAYS
from tidewick.sources.pages import PAGE_VERSION, page_bars, page_contents, page_rejects
from tidewick.sources.stored import StoredTable
from tidewick.streaming.replay import IS_BOOKMARK, Replay
from tidewick.streaming.runner import CATCH_UP, Pace, consume
from tidewick.workspace import cached, make_temp_path, checkpoint_df


def stream_page_ingest(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Upsert incoming API responses into the ``bars`` table and quarantine invalid ones in ``rejected``."""
    state_dir = state_dir or make_temp_path(spark, "page-stream")
    bars_table = StoredTable(spark, f"{state_dir}/bars", BAR_KEY, PAGE_VERSION)
    rejected_table = StoredTable(spark, f"{state_dir}/rejected", PAGE_VERSION)

    def process_batch(batch_df: DataFrame) -> None:
        with cached(page_contents(batch_df)) as parsed_df:
            rejected_table.merge(page_rejects(parsed_df))
            bars_table.merge(page_bars(parsed_df))

    consume(spark, data_dir, "candle_pages", state_dir, process_batch, pace)
    return bars_table.read().select(*BAR_KEY, "page_id", *BAR_VALUES)


def stream_candle_features(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Maintain each market's most recent feature vector in the ``latest`` table.

    A late or corrected bar can change any feature, so its market is recomputed from shortly before that date.
    """
    state_dir = state_dir or make_temp_path(spark, "candle-stream")
    bars_table = StoredTable(spark, f"{state_dir}/bars", BAR_KEY, ["arrival_id"])
    latest_table = StoredTable(spark, f"{state_dir}/latest", ["market"])

    def process_batch(batch_df: DataFrame) -> None:
        replay = Replay.after(
            bars_table.merge(records_to_bars(batch_df)), BAR_KEY, state_dir
        )
        indexed_df = replay.placed(replay.read(bars_table), MARKET_DAYS)
        features_df = checkpoint_df(
            with_candle_features(indexed_df, only=f"next_date IS NULL OR {IS_BOOKMARK}")
        )
        replay.leave_bookmarks(features_df)
        latest_df = features_df.filter("next_date IS NULL")
        latest_table.merge(
            latest_df.selectExpr(
                *BAR_KEY, "arrival_id", "position + 1 AS n_bars", *CANDLE_FEATURES
            )
        )

    consume(spark, data_dir, "candles", state_dir, process_batch, pace)
    return latest_table.read()
