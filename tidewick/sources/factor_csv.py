"""Parse delivered CSV files of daily factor data, each with its own header.

Spark's CSV reader applies one schema to every file in a scan, so files with differing columns are parsed here with
built-in string functions: comma-separated, header first, LF or CRLF, optional double quotes, empty lines skipped.
Files are parsed in their input partitions and deduplicated afterwards, to avoid shuffling the raw file contents.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewick.columns import FACTOR_PATTERN, FACTORS, NON_FEATURES, OUTCOMES, TARGET
from tidewick.functions.numeric import finite_sql
from tidewick.operators.versions import keep_latest

# A field is quoted only if it starts with a quote. Quoted fields may contain commas, line breaks and doubled quotes.
QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'
RECORD_PATTERN = rf'(?:(?<![^,\n]){QUOTED_FIELD_PATTERN}|[^"\r\n]++|"|\r(?!\n|\z))++'
FIELD_PATTERN = rf",((?:{QUOTED_FIELD_PATTERN})?+[^,]*+)"

INTEGER_PATTERN = r"\A[+-]?\d+\z"
DECIMAL_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"

MAX_FACTORS = 10_000


def get_training_columns(factors: Sequence[str] = FACTORS) -> tuple[str, ...]:
    """Return the value columns of a history row: the factors, the regime and the outcomes."""
    return (*factors, "regime", *OUTCOMES)


def read_csv(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read CSV files that have the same header. Without ``schema``, types and dates are inferred from all rows."""
    return spark.read.csv(
        path,
        schema,
        header=True,
        inferSchema=schema is None,
        enforceSchema=False,
        escape='"',
    )


def parse_csv_files(files_df: DataFrame) -> DataFrame:
    """Parse each file into ``header`` fields, their lowercase ``names``, ``records`` and any file-level ``defect``."""
    lines = F.regexp_extract_all(
        F.coalesce("csv_text", F.lit("")), F.lit(RECORD_PATTERN), 0
    )
    # Properly quoted fields match first, so the group captures only opening quotes that are never closed.
    unclosed_quotes = F.regexp_extract_all(
        "csv_text", F.lit(rf'(?<![^,\n])(?:{QUOTED_FIELD_PATTERN}|("))'), 1
    )
    has_unclosed_quote = F.col("csv_text").contains('"') & F.array_contains(
        unclosed_quotes, '"'
    )
    parsed_df = files_df.select(
        "file_id", "series_id", lines.alias("lines"), has_unclosed_quote.alias("is_cut")
    ).select(
        "file_id",
        "series_id",
        "is_cut",
        _split_fields(F.get("lines", 0)).alias("header"),
        F.expr("slice(lines, 2, size(lines)) AS records"),
    )
    defect_sql = f"""CASE WHEN header IS NULL THEN 'empty' WHEN NOT array_contains(names, 'date_id') THEN 'no_date_id'
                      WHEN NOT array_contains(names, '{TARGET}') THEN 'no_target'
                      WHEN is_cut THEN 'unclosed_quote' END"""
    return parsed_df.withColumn("names", F.transform("header", F.lower)).withColumn(
        "defect", F.expr(defect_sql)
    )


def collect_header_factors(files_df: DataFrame) -> list[str]:
    """Collect the distinct factor names from the headers of valid files, sorted by code point."""
    names_df = parse_csv_files(files_df).select(
        F.explode(F.when(F.isnull("defect"), F.col("names"))).alias("name")
    )
    factor_rows = (
        names_df.filter(F.col("name").rlike(rf"\A{FACTOR_PATTERN}\z"))
        .distinct()
        .take(MAX_FACTORS + 1)
    )
    if len(factor_rows) > MAX_FACTORS:
        raise ValueError(f"the files name more than {MAX_FACTORS} factors")
    return sorted(row.name for row in factor_rows)


def parse_typed_records(
    files_df: DataFrame, factors: Sequence[str] = FACTORS
) -> DataFrame:
    """Return one typed row per record with ``get_training_columns(factors)``, plus one row per invalid file.

    ``problem`` is null for a valid record. Otherwise it is the file's defect, ``ragged`` for a record with the
    wrong number of fields, or ``bad_date_id``. If a header name is duplicated, its first occurrence is used.
    """
    columns = ("date_id", *get_training_columns(factors))
    indices_sql = f"""array({", ".join(f"int(array_position(names, '{name}')) - 1" for name in columns)}) AS places"""
    indexed_df = parse_csv_files(files_df).selectExpr(
        "* EXCEPT (header, names)", "size(header) AS width", indices_sql
    )
    records_df = indexed_df.selectExpr(
        "* EXCEPT (records)",
        "posexplode_outer(if(defect IS NULL, records, NULL)) AS (record_no, record)",
    )
    field_exprs = {name: f"get(cells, places[{i}])" for i, name in enumerate(columns)}
    raw_df = records_df.withColumn("cells", _split_fields(F.col("record"))).selectExpr(
        "file_id",
        "series_id",
        "record_no + 1 AS record_no",
        "record",
        """CASE WHEN defect IS NOT NULL THEN defect WHEN record IS NULL THEN 'no_rows'
                WHEN size(cells) <> width THEN 'ragged' END AS defect""",
        *(
            f"{expr if name == 'regime' else f'trim({expr})'} AS {name}"
            for name, expr in field_exprs.items()
        ),
    )
    cast_exprs = {name: _parse_double_sql(name) for name in columns} | {
        "date_id": _parse_integer_sql("date_id"),
        "regime": "nullif(regime, '')",
    }
    typed_df = raw_df.withColumns(
        {name: F.expr(sql) for name, sql in cast_exprs.items()}
    )
    validated_df = typed_df.withColumn(
        "problem", F.expr("coalesce(defect, if(date_id IS NULL, 'bad_date_id', NULL))")
    )
    return validated_df.withColumn(
        "record", F.expr("if(problem IS NULL, NULL, record)")
    ).drop("defect")


def get_latest_valid_records(records_df: DataFrame) -> DataFrame:
    """Deduplicate the output of ``parse_typed_records``, keeping the last valid record per file and day."""
    # Null the record number of invalid records so that valid ones take precedence. Spark would push a filter here
    # below the parsing step and parse every record twice: once for the predicate and once for the projection.
    valid_record_no = F.when(F.col("problem").isNull(), F.col("record_no"))
    latest_df = keep_latest(
        records_df.withColumn("record_no", valid_record_no),
        ("file_id", "date_id"),
        "record_no",
    )
    return latest_df.filter("record_no IS NOT NULL").drop(
        "record_no", "record", "problem"
    )


def get_rejected_records(records_df: DataFrame) -> DataFrame:
    """Return the files and records rejected by ``parse_typed_records``, with the ``reason`` and raw record text."""
    rejected_df = records_df.filter("problem IS NOT NULL")
    return rejected_df.select(
        "file_id", "series_id", "record_no", F.col("problem").alias("reason"), "record"
    ).distinct()


def infer_column_types(files_df: DataFrame) -> DataFrame:
    """For each file and column, infer the type from all values, count non-empty values and flag numeric features."""
    # Include the header in the aggregation as record 0, so that a file without records still reports its columns.
    # The header count also gives the number of copies of the file, which corrects the counts for duplicates.
    field_arrays = F.concat(F.array("header"), F.transform("records", _split_fields))
    records_df = parse_csv_files(files_df).select(
        "file_id",
        "header",
        F.posexplode_outer(field_arrays).alias("record_no", "cells"),
    )
    fields_df = records_df.filter("size(cells) = size(header)").selectExpr(
        "file_id", "record_no", "posexplode(arrays_zip(header, cells)) AS (place, cell)"
    )
    values_df = fields_df.withColumn(
        "value", F.expr("if(record_no > 0, nullif(trim(cell.cells), ''), NULL)")
    )
    type_rank_sql = f"""CASE WHEN value IS NULL THEN 1 WHEN {_parse_integer_sql("value")} IS NOT NULL THEN 2
                          WHEN {_parse_double_sql("value")} IS NOT NULL THEN 3 ELSE 4 END"""
    column_stats_df = values_df.groupBy(
        "file_id", "place", F.col("cell.header").alias("column_name")
    ).agg(
        F.expr(
            f"elt(max({type_rank_sql}), 'empty', 'long', 'double', 'string') AS inferred_type"
        ),
        F.expr("count(value) div count_if(record_no = 0) AS n_values"),
    )
    is_feature = F.col("inferred_type").isin("long", "double") & ~F.lower(
        "column_name"
    ).isin(*NON_FEATURES)
    output_exprs = (
        "file_id",
        "place + 1 AS column_no",
        "column_name",
        "inferred_type",
        "n_values",
    )
    return column_stats_df.selectExpr(*output_exprs).withColumn(
        "is_feature", is_feature
    )


def validate_files(files_df: DataFrame) -> DataFrame:
    """Return each file's ``status`` and its counts of records, ragged records and invalid numeric fields."""
    numeric_col_pattern = rf"\A(?:{'|'.join(('date_id', *OUTCOMES, FACTOR_PATTERN))})\z"
    parsed_df = parse_csv_files(files_df).selectExpr(
        "file_id",
        "series_id",
        "defect",
        f"transform(names, name -> name RLIKE r'{numeric_col_pattern}') AS numeric",
        "records",
    )
    records_df = parsed_df.selectExpr(
        "*", "posexplode_outer(records) AS (place, record)"
    )
    fields_df = records_df.withColumn("cells", _split_fields(F.col("record")))
    copy_count_sql = "count_if(nvl(place, 0) = 0)"
    is_invalid_number_sql = f"(cell, i) -> numeric[i] AND trim(cell) <> '' AND {_parse_double_sql('trim(cell)')} IS NULL"
    count_exprs = {
        "n_records": "count(record)",
        "n_ragged": "count_if(array_size(cells) <> size(numeric))",
        "n_bad_cells": f"sum(if(array_size(cells) = size(numeric), size(filter(cells, {is_invalid_number_sql})), 0))",
    }
    per_copy_counts = (
        F.expr(f"{expr} div {copy_count_sql} AS {name}")
        for name, expr in count_exprs.items()
    )
    counts_df = fields_df.groupBy("file_id", "series_id", "defect").agg(
        *per_copy_counts
    )
    status_sql = """coalesce(defect, CASE WHEN n_records = 0 THEN 'no_rows' WHEN n_ragged > 0 THEN 'ragged'
                                      WHEN n_bad_cells > 0 THEN 'bad_numbers' ELSE 'ok' END) AS status"""
    return counts_df.selectExpr(
        "file_id", "series_id", status_sql, "n_records", "n_ragged", "n_bad_cells"
    )


def _split_fields(record: Column) -> Column:
    """Split a CSV record into fields, using the slower regex only for records that contain a quote."""

    def unquote(field: Column) -> Column:
        stripped = F.regexp_replace(field, r'(?s)\A"((?:[^"]++|"")*+)"', "$1")
        return F.when(
            field.startswith('"'), F.replace(stripped, F.lit('""'), F.lit('"'))
        ).otherwise(field)

    unquoted_fields = F.transform(
        F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD_PATTERN), 1),
        unquote,
    )
    return F.when(record.contains('"'), unquoted_fields).otherwise(F.split(record, ","))


def _parse_integer_sql(text: str) -> str:
    return f"CASE WHEN {text} RLIKE r'{INTEGER_PATTERN}' THEN try_cast({text} AS BIGINT) END"


def _parse_double_sql(text: str) -> str:
    return f"CASE WHEN {text} RLIKE r'{DECIMAL_PATTERN}' THEN {finite_sql(f'try_cast({text} AS DOUBLE)')} END"
