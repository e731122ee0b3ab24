"""Test response body and CSV parsing against Python's parsers. Inputs are synthetic, many deliberately malformed."""

import csv
import io
import json
import os
import random

import pytest

from tests.comparing import to_sorted_pandas
from tidewick.sources.factor_csv import (
    infer_column_types,
    get_rejected_records,
    parse_typed_records,
    get_latest_valid_records,
)
from tidewick.sources.imports import (
    import_factor_csv,
    import_page_files,
    read_factor_csv,
)
from tidewick.sources.tables import deduplicate_factor_rows, load_history

TIME_FIELD_JSON = '"candle_date_time_kst":"2024-01-02T09:00:00"'
LABEL = "market_forward_excess_returns"


def pages(spark, bodies):
    rows = [(page_id, "AAA", 200, body) for page_id, body in enumerate(bodies)]
    return spark.createDataFrame(
        rows, "page_id bigint, market string, status_code int, body string"
    )


def make_csv_files_df(spark, texts):
    rows = [(file_id, 1, text) for file_id, text in enumerate(texts)]
    return spark.createDataFrame(
        rows, "file_id bigint, series_id bigint, csv_text string"
    )


def is_array_of_objects(body: str) -> bool:
    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    try:
        parsed = json.loads(body, parse_constant=reject_constant)
    except ValueError:
        return False
    return isinstance(parsed, list) and all(isinstance(item, dict) for item in parsed)


def test_field_splitting_matches_csv_module(spark):
    rng = random.Random(2)
    fragments = ["a", " ", ",", '"', "\n", "\r\n", "\\", "$1", "점"]
    regimes = [
        "".join(rng.choices(fragments, k=rng.randrange(5))) for _ in range(400)
    ] + ["x" * 100_000 + ',"']
    texts = []
    for quoting, line_terminator in (
        (csv.QUOTE_MINIMAL, "\r\n"),
        (csv.QUOTE_ALL, "\n"),
    ):
        buffer = io.StringIO()
        records = [(regime, date_id, 0) for date_id, regime in enumerate(regimes)]
        csv.writer(buffer, quoting=quoting, lineterminator=line_terminator).writerows(
            [("regime", "date_id", LABEL), *records]
        )
        texts.append(buffer.getvalue())
    result = to_sorted_pandas(
        get_latest_valid_records(parse_typed_records(make_csv_files_df(spark, texts))),
        "file_id",
        "date_id",
    )
    assert result["regime"].tolist() == [regime or None for regime in regimes] * 2


def test_quote_in_unquoted_field_is_literal(spark):
    valid_df = get_latest_valid_records(
        parse_typed_records(
            make_csv_files_df(
                spark, [f'date_id,regime,{LABEL}\n1,5" up,0\n2,3" down,0\n']
            )
        )
    )
    assert to_sorted_pandas(valid_df, "date_id")["regime"].tolist() == [
        '5" up',
        '3" down',
    ]


def test_rejects_invalid_records_and_files_with_reason(spark):
    texts = [f"date_id,{LABEL}\n1,0\n2\nx,0\n", "date_id\n1\n", f"{LABEL}\n1\n", None]
    rejected = to_sorted_pandas(
        get_rejected_records(parse_typed_records(make_csv_files_df(spark, texts))),
        "file_id",
        "record_no",
    )
    assert rejected["reason"].tolist() == [
        "ragged",
        "bad_date_id",
        "no_target",
        "no_date_id",
        "empty",
    ]
    assert rejected["record"].tolist()[:2] == ["2", "x,0"]


def test_infers_column_type_from_all_values(spark):
    text = (
        "ID,late,huge,odd,none\n"
        + "1,,1,1,\n" * 150
        + "2, 7 ,9223372036854775808,inf, \n"
    )
    types = to_sorted_pandas(
        infer_column_types(make_csv_files_df(spark, [text])), "column_no"
    )
    assert types["inferred_type"].tolist() == [
        "long",
        "long",
        "double",
        "string",
        "empty",
    ]
    assert types["is_feature"].tolist() == [False, True, True, False, False]


def test_imports_csv_file_into_history_table(spark, tmp_path):
    (tmp_path / "history.csv").write_text(
        f"date_id,M1,M17,{LABEL}\n0,1.5,n/a,0.01\n1,,2,0.02\n0,2.5,3,0.03\n"
    )
    import_factor_csv(spark, str(tmp_path / "history.csv"), str(tmp_path), series_id=4)
    history_df = load_history(spark, str(tmp_path)).select(
        "series_id", "date_id", "m1", "m17", LABEL
    )
    assert sorted(history_df.collect()) == [
        (4, 0, 2.5, 3.0, 0.03),
        (4, 1, None, 2.0, 0.02),
    ]


@pytest.mark.parametrize("longer", ["old", "new"])
def test_deduplication_prefers_newer_file_regardless_of_size(spark, tmp_path, longer):
    for version, value in ("old", 1), ("new", 2):
        records = range(500 if version == longer else 2)
        (tmp_path / f"{version}.csv").write_text(
            "date_id,M1,regime\n" + "".join(f'{d},{value}," a,점"\n' for d in records)
        )
        os.utime(tmp_path / f"{version}.csv", (value * 10**6,) * 2)
    records = deduplicate_factor_rows(read_factor_csv(spark, str(tmp_path))).where(
        "date_id < 2"
    )
    assert records.select("m1", "regime").collect() == [(2.0, " a,점")] * 2


def test_rejects_candle_without_market(spark, tmp_path):
    (tmp_path / "page.json").write_text(
        f'[{{"market":"AAA",{TIME_FIELD_JSON}}},{{{TIME_FIELD_JSON},"trade_price":5}}]'
    )
    assert (
        import_page_files(spark, str(tmp_path / "page.json"), str(tmp_path)).count()
        == 1
    )
    (candle,) = spark.read.parquet(str(tmp_path / "rejected_candles.parquet")).collect()
    assert (candle.reason, candle.place, candle.trade_price) == ("no_market", 1, 5.0)
    assert candle.file.endswith("page.json")


def test_rejects_entire_file_with_unclosed_quote(spark):
    records_df = parse_typed_records(
        make_csv_files_df(
            spark, [f'date_id,{LABEL},regime\n1,0,"a\n,""b"\n2,0,"cut off']
        )
    )
    assert get_latest_valid_records(records_df).isEmpty()
    assert [row.reason for row in get_rejected_records(records_df).collect()] == [
        "unclosed_quote"
    ]
