"""Size limit for the Arrow batches that Spark sends to Python workers."""

from pyspark.sql import SparkSession

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 7 << 20


def limit_arrow_batches(spark: SparkSession) -> None:
    """Set a small Arrow batch size limit unless the session already has one configured. Does not affect results.

    Several copies of each batch are held off-heap, and Spark's default is sized for short rows, not documents.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
