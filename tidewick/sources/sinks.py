"""Output writers for reports and downstream systems. None of them overwrites an existing directory."""

import json
import logging
from collections.abc import Mapping, Sequence
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewick.columns import quoted
from tidewick.kernels.line_files import write_lines
from tidewick.sources.files import create_text_atomically, exists, mounted_path
from tidewick.workspace import repartition_by_keys

log = logging.getLogger(__name__)

# Preserve whitespace and newlines in market codes across a write/read round trip.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
JSON_OPTIONS = {"ignoreNullFields": False}

# The partition value that Spark uses for an empty or null key.
NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


def write_parquet(
    df: DataFrame, path: str, options: Mapping[str, Any] | None = None
) -> DataFrame:
    """Write ``df`` as Parquet and read it back, so that downstream steps do not recompute it."""
    df.write.options(**options or {}).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_report(spark: SparkSession, path: str, figures: Mapping[str, Any]) -> None:
    """Log a run's summary metrics and save them as a single JSON file."""
    log.info("%s: %s", path, figures)
    create_text_atomically(spark, path, json.dumps(figures, indent=1))


def write_csv_per_group(
    df: DataFrame, path: str, by: Sequence[str], order: str
) -> None:
    """Write one CSV file per group, sorted by ``order``. Each file includes a header and the grouping columns."""
    _write_per_group(df, path, by, order, df.columns, "csv", CSV_OPTIONS)


def read_csv_groups(source_df: DataFrame, path: str, by: Sequence[str]) -> DataFrame:
    """Read the output of ``write_csv_per_group`` using the schema of ``source_df``."""
    df = (
        source_df.sparkSession.read.schema(source_df.schema)
        .options(**CSV_OPTIONS, recursiveFileLookup=True)
        .csv(path)
    )
    # The CSV reader parses empty strings as null. Group keys are never null, so restore them.
    return df.fillna("", list(by))


def write_json_per_group(df: DataFrame, path: str, by: Sequence[str]) -> None:
    """Write one JSON Lines file per group, including null fields."""
    _write_per_group(df, path, by, by[0], df.columns, "json", JSON_OPTIONS)


def write_text_per_group(
    df: DataFrame, path: str, by: Sequence[str], text: str
) -> None:
    """Write the column named by ``text`` as one text file per group."""
    _write_per_group(df, path, by, by[0], [text], "text", {})


def write_mounted_files(
    sorted_df: DataFrame,
    path: str,
    file_col: Column,
    line_col: Column,
    header: str = "",
) -> None:
    """Write each ``line_col`` value to the file named by ``file_col`` in a new directory on a mounted file system.

    Rows for the same file must be contiguous. Tasks write the files directly because, without its native library,
    Hadoop spawns a process for every directory, file and checksum on a mount, then moves them one by one on commit.
    """
    spark = sorted_df.sparkSession
    if exists(spark, path):
        raise FileExistsError(path)
    line_bytes = F.concat(F.coalesce(line_col, F.lit("")), F.lit("\n")).cast("binary")
    lines_df = sorted_df.select(file_col.alias("file"), line_bytes.alias("line"))
    write_partition = partial(
        write_lines, root=mounted_path(spark, path), header=header.encode()
    )
    lines_df.mapInArrow(write_partition, lines_df.schema).write.format("noop").mode(
        "append"
    ).save()
    create_text_atomically(spark, f"{path}/_SUCCESS", "")


def _write_per_group(
    df: DataFrame,
    path: str,
    by: Sequence[str],
    order: str,
    columns: Sequence[str],
    kind: str,
    options: dict[str, Any],
) -> None:
    """Write one partition directory per group, such as ``for_market=ABC``. Keys are URL-encoded for portability."""
    spark = df.sparkSession
    dir_cols = {f"for_{name}": F.url_encode(F.col(name).cast("string")) for name in by}
    sorted_df = repartition_by_keys(
        df.withColumns(dir_cols), *dir_cols
    ).sortWithinPartitions(*dir_cols, order)
    if not mounted_path(spark, path) or exists(spark, path):
        sorted_df.select(*columns, *dir_cols).write.partitionBy(*dir_cols).options(
            **options
        ).format(kind).save(path)
        return

    row, header = F.struct(*map(quoted, columns)), ""
    if kind == "csv":
        name, line = "part-00000.csv", F.to_csv(row, options)
        header = (
            spark.sql("VALUES 0")
            .select(F.to_csv(F.struct(*map(F.lit, columns)), options))
            .first()[0]
            + "\n"
        )
    elif kind == "json":
        name, line = "part-00000.json", F.to_json(row, options)
    else:
        name, line = "part-00000.txt", F.col(*columns)
    write_mounted_files(
        sorted_df,
        path,
        F.concat_ws("/", *map(_partition_dir_name, dir_cols), F.lit(name)),
        line,
        header,
    )


def _partition_dir_name(key: str) -> Column:
    """Build the partition directory name that Spark would use for a URL-encoded key."""
    escaped = f"replace(replace({quoted(key)}, '%', '%25'), '*', '%2A')"
    return F.concat(
        F.lit(f"{key}="),
        F.expr(f"coalesce(nullif({escaped}, ''), '{NULL_PARTITION_VALUE}')"),
    )
