"""Spark session setup and helpers for the shared directory that holds checkpoints and temporary files."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidewick.sources.files import delete_on_exit, delete_dir

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

MAX_BROADCAST_ROWS_CONF = "spark.tidewick.maxBroadcastRows"
DEFAULT_MAX_BROADCAST_ROWS = 1_000_000

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Optimize skewed joins even when that introduces an extra shuffle for the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every expression makes wide plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session with the recommended settings. Results do not depend on these settings."""
    builder = SparkSession.builder.appName("tidewick").config(
        map={**DEFAULT_SPARK_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory (``spark.checkpoint.dir``), which must be accessible to all executors.

    Only a local session may leave it unset, in which case a temporary directory is created and deleted on process exit.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"set {CHECKPOINT_DIR_CONF} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tidewick-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def make_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint_df(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


class ManagedCheckpoint:
    """A checkpointed DataFrame, exposed as ``rows``, that the caller releases when it is no longer needed.

    Spark retains checkpoint files at least until garbage collection, and indefinitely by default.
    """

    def __init__(self, df: DataFrame) -> None:
        self.rows = checkpoint_df(df)
        self._folder = (
            self.rows._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
        )

    def release(self) -> None:
        """Delete this checkpoint's files. ``rows`` cannot be read afterwards."""
        delete_dir(self.rows.sparkSession, self._folder)

    def __enter__(self) -> DataFrame:
        return self.rows

    def __exit__(self, *_: object) -> None:
        self.release()


def zip_dataframes(left: DataFrame, right: DataFrame) -> DataFrame:
    """Combine the columns of two checkpointed DataFrames without a shuffle.

    ``right`` must be derived row by row from ``left``. Calls ``RDD.zip`` on the JVM so rows do not pass through Python.
    """
    spark = left.sparkSession
    left_jdf = left._jdf.toDF()
    right_jdf = right._jdf.toDF()
    encoder = spark._jvm.org.apache.spark.sql.Encoders.tuple(
        left_jdf.encoder(), right_jdf.encoder()
    )
    pairs = spark._jsparkSession.createDataset(
        left_jdf.javaRDD().zip(right_jdf.javaRDD()).rdd(), encoder
    )
    return DataFrame(pairs.toDF(), spark).select("_1.*", "_2.*")


def cleanup_shuffle_files(spark: SparkSession) -> None:
    """Request a JVM garbage collection, the only time Spark detects and removes unreferenced shuffle files."""
    spark._jvm.System.gc()


def stage_as_parquet(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize ``df`` like ``checkpoint_df``, but as a Parquet table that is deleted when the application exits.

    Parquet allows column pruning and gives the planner accurate size statistics. A checkpoint inherits its plan's size
    estimate instead, which grows across iterative joins until planning takes longer than execution.
    """
    staging_path = make_temp_path(df.sparkSession, prefix)
    df.write.parquet(staging_path)
    delete_on_exit(df.sparkSession, staging_path)
    return df.sparkSession.read.schema(df.schema).parquet(staging_path)


class SizedDataFrame(NamedTuple):
    """A narrow DataFrame (``rows``) with a known upper bound on its row count (``size``)."""

    rows: DataFrame
    size: int

    @property
    def fits_broadcast(self) -> bool:
        limit = self.rows.sparkSession.conf.get(
            MAX_BROADCAST_ROWS_CONF, str(DEFAULT_MAX_BROADCAST_ROWS)
        )
        return self.size <= int(limit)

    @property
    def for_join(self) -> DataFrame:
        """The DataFrame with a broadcast join hint if within the broadcast row limit, otherwise a sort-merge hint."""
        return self.rows.hint("broadcast" if self.fits_broadcast else "merge")


def checkpoint_and_count(df: DataFrame, weight: Column | None = None) -> SizedDataFrame:
    """Checkpoint and count ``df`` in one pass. Each row counts ``weight`` times, to account for array column sizes."""
    observation = Observation()
    checkpointed_df = checkpoint_df(
        df.observe(
            observation, F.sum(F.lit(1) if weight is None else weight).alias("size")
        )
    )
    return SizedDataFrame(checkpointed_df, observation.get.get("size") or 0)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for the duration of a ``with`` block. Lineage is preserved, so lost partitions are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_by_keys(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition by ``keys`` into exactly the configured number of shuffle partitions.

    Adaptive query execution coalesces partitions by byte size, which limits parallelism for steps whose cost is per
    group, such as fitting a model, opening a file or fetching many rows.
    """
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Any], max_workers: int | None = None
) -> list[Any]:
    """Run independent Spark actions concurrently to use idle executors, and return their results in order.

    If set, ``max_workers`` limits how many actions run at a time.
    """
    with ThreadPoolExecutor(max_workers or len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
