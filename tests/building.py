"""Builders for small test input tables. All data is synthetic, and much of it is intentionally malformed."""

import json
import math
import random
from dataclasses import replace
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tidewick.columns import CANDLE_FIELDS, FACTORS, LAGGED_OUTCOMES, OUTCOMES
from tidewick.sources.tables import SCHEMAS

SQL_TO_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "BOOLEAN": pa.bool_(),
    "DATE": pa.date32(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}
NULL_AND_NON_FINITE_VALUES = (None, math.nan, math.inf, -math.inf)
INVALID_TIMESTAMPS = (
    None,
    "",
    "n/a",
    "2025-02-30T09:00:00",
    "2025-1-5T09:00:00",
    "2025-01-05",
    "2025-01-05T25:00:00",
)
INVALID_TIMESTAMPS += (
    "2025-01-05T09:00:00Z",
    " 2025-01-05T09:00:00",
    "2025-01-05T09:00:00\n",
    "2025-01-05 09:00:00",
)
LAST_DAY = date(2025, 12, 5)
LANDED_AT = datetime(2025, 12, 6, tzinfo=UTC)


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the schema of the input table ``table_name``. Missing columns are null."""
    columns = (column.split() for column in SCHEMAS[table_name].split(", "))
    return pa.Table.from_pylist(
        rows,
        pa.schema(
            {column: SQL_TO_ARROW_TYPES[sql_type] for column, sql_type in columns}
        ),
    )


def append_to_table(
    data_dir: Path, table_name: str, rows: list[dict] | pa.Table
) -> str:
    """Append one Parquet part file to ``table_name`` under ``data_dir``, and return ``data_dir`` as a string."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_path = table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    pq.write_table(
        rows if isinstance(rows, pa.Table) else make_arrow_table(table_name, rows),
        part_path,
    )
    return str(data_dir)


def make_candle(market: str, day: date, close: float | None, **overrides) -> dict:
    """Build a candle record fetched on the next day, with its other numeric fields derived from the close and date."""
    scale = close or 1.0
    values = (
        0.99 * scale,
        1.02 * scale,
        0.97 * scale,
        close,
        10.0 + day.day,
        (10.0 + day.day) * scale,
    )
    fetched_at = datetime.combine(day + timedelta(days=1), datetime.min.time(), UTC)
    record = {
        "market": market,
        "candle_date_time_kst": f"{day}T09:00:00",
        "fetched_at": fetched_at,
    }
    return record | dict(zip(CANDLE_FIELDS, values)) | overrides


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate small versions of all input tables, covering the edge cases that the jobs must handle."""
    rng = random.Random(seed)
    candles, (history, scoring) = _make_candles(rng), _make_factor_days(rng)
    tables = {
        "candles": candles,
        "candle_pages": _make_pages(rng, candles),
        "candle_forecasts": _make_candle_forecasts(rng),
        "factor_history": history,
        "scoring_rows": scoring,
        "factor_files": _make_factor_files(),
        "factor_forecasts": _make_factor_forecasts(rng, history),
    }
    for table_name, rows in tables.items():
        sequence_col = SCHEMAS[table_name].split()[0]
        rows[:] = [
            row | {sequence_col: sequence_num}
            for sequence_num, row in enumerate(rows, start=-3)
        ]
        rows += rng.sample(rows, len(rows) // 20 + 2)
        rng.shuffle(rows)
    return tables | {
        "backtest_requests": _make_requests(),
        "blend_settings": _make_blend_settings(),
    }


def _maybe_corrupt(
    rng: random.Random, value: float | None, probability: float
) -> float | None:
    return (
        rng.choice(NULL_AND_NON_FINITE_VALUES) if rng.random() < probability else value
    )


def _make_candles(rng: random.Random) -> list[dict]:
    def random_walk(n_days: int) -> list[float]:
        closes = [100.0]
        while len(closes) < n_days:
            closes.append(closes[-1] * math.exp(rng.gauss(0, 0.03)))
        return closes

    closes_by_market = {
        "AAA": random_walk(330),
        "aaa ": random_walk(241),
        "SHORT": random_walk(240),
        'ㅎ/%=,"': [_maybe_corrupt(rng, close, 0.03) for close in random_walk(300)],
        "FLAT": [7.7] * 250,
        "DOUBLING": [2.0**day for day in range(245)],
        "WIPED": random_walk(200) + [0.0] + random_walk(60),
        "NEGATIVE": random_walk(150)
        + [-close for close in random_walk(50)]
        + random_walk(50),
        "GAPPY": [None] * 5 + random_walk(20) + [None] * 130 + random_walk(20),
        "": random_walk(2),
        "007": random_walk(1),
    }
    rows = []
    for market, prices in closes_by_market.items():
        day_offsets = sorted(
            rng.sample(range(len(prices) + 6), len(prices)), reverse=True
        )
        for offset, close in zip(day_offsets, prices):
            volume = _maybe_corrupt(
                rng, rng.choice([0.0, rng.uniform(1, 1e9), rng.uniform(1, 50)]), 0.005
            )
            overrides = {
                "candle_acc_trade_volume": volume,
                "high_price": (close or 1) * rng.uniform(1, 1.1),
            }
            rows.append(
                make_candle(
                    market, LAST_DAY - timedelta(days=offset), close, **overrides
                )
            )
    rows += [
        make_candle("AAA", LAST_DAY - timedelta(days=3), close)
        for close in random_walk(400)
    ]
    rows += [
        make_candle(
            "AAA", LAST_DAY - timedelta(days=offset), 90.0, fetched_at=LANDED_AT
        )
        for offset in (100, 400)
    ]
    rows += [
        make_candle("OLD", date(2020, 12, 29) + timedelta(days=day), 5.0 + day)
        for day in range(6)
    ]
    rows.insert(0, make_candle("OLD", date(2021, 1, 1), 1.0, fetched_at=LANDED_AT))
    for market in ("AAA", "UNDATED"):
        rows += [
            make_candle(market, LAST_DAY, 1.0, candle_date_time_kst=timestamp)
            for timestamp in INVALID_TIMESTAMPS
        ]
    return rows


def _make_pages(rng: random.Random, candles: list[dict]) -> list[dict]:
    def make_page(market: str, body: str | None, status: int | None = 200) -> dict:
        return {
            "market": market,
            "cursor_to": "",
            "status_code": status,
            "body": body,
            "fetched_at": LANDED_AT,
        }

    def to_api_record(record: dict) -> dict:
        fields = {
            name: value
            for name in CANDLE_FIELDS
            if (value := record[name]) is None or math.isfinite(value)
        }
        return {
            "market": "other",
            "candle_date_time_kst": record["candle_date_time_kst"],
            **fields,
        }

    pages = []
    for market in dict.fromkeys(record["market"] for record in candles):
        records = [
            to_api_record(record) for record in candles if record["market"] == market
        ]
        pages += [
            make_page(market, json.dumps(records[start : start + 130]))
            for start in range(0, len(records), 120)
        ]
    mistyped = {
        "candle_date_time_kst": "2024-05-05T00:00:00",
        "trade_price": "1.5",
        "low_price": 3,
        "high_price": [],
    }
    bodies = (
        "[]",
        " [ ] ",
        "",
        None,
        "{}",
        "[1]",
        "[{}, null]",
        "[{}]",
        '[{"a": 1}',
        "[]x",
        json.dumps([mistyped]),
    )
    pages += [make_page(rng.choice(["SHORT", "NOTHING"]), body) for body in bodies]
    return pages + [
        make_page("DOWN", pages[0]["body"], 500),
        make_page("DOWN", None, None),
    ]


def _make_candle_forecasts(rng: random.Random) -> list[dict]:
    spans = {
        "AAA": 200,
        "aaa ": 150,
        "FLAT": 90,
        "DOUBLING": 60,
        "WIPED": 100,
        "NEGATIVE": 190,
        "": 8,
        "UNKNOWN": 3,
    }
    keys = [
        (market, offset)
        for market, span in spans.items()
        for offset in range(span)
        if rng.random() < 0.95
    ]
    return [
        {
            "market": market,
            "date_kst": LAST_DAY - timedelta(days=offset),
            "p_up": _maybe_corrupt(
                rng, rng.choice([0.52, 0.48, 0.5, 1.4, -0.2, 0.9, rng.random()]), 0.05
            ),
            "r_hat": _maybe_corrupt(
                rng, rng.choice([-0.0005, 0.0005, 0.0, rng.gauss(0.002, 0.004)]), 0.05
            ),
        }
        for market, offset in [*keys, *rng.sample(keys, 30), ('ㅎ/%=,"', 5000)]
    ]


def _make_factor_days(rng: random.Random) -> tuple[list[dict], list[dict]]:
    def make_row(series_id: int, date_id: int) -> dict:
        factors = {name: _maybe_corrupt(rng, rng.gauss(0, 1), 0.04) for name in FACTORS}
        factors |= {
            "d1": rng.choice([0, 1, 1, None]),
            "d2": rng.choice([-1, 0]),
            "p3": 0.1,
            "e3": None,
        }
        factors |= {
            "s2": rng.choice([0.0, -1e-6, 2.0]),
            "v3": None if date_id % 2 else 1.0 * rng.randrange(3),
        }
        signal = rng.gauss(0, 1)
        factors |= {"m1": signal} | ({"e1": None} if 20 < date_id < 140 else {})
        factors |= (
            {"i1": rng.choice([0.3, 0.3, None]), "p2": factors["p1"]}
            if series_id == 3
            else {}
        )
        fwd_return = {2: 0.001, 4: 0.0, 5: rng.choice([-1.5, 0.3, 0.2]), 6: -1.0}.get(
            series_id
        )
        fwd_return = (
            _maybe_corrupt(rng, 0.01 * signal + rng.gauss(0, 0.01), 0.03)
            if fwd_return is None
            else fwd_return
        )
        outcomes = (
            dict(
                zip(OUTCOMES, (fwd_return, 0.0001, fwd_return and fwd_return - 0.0001))
            )
            if series_id != 7
            else {}
        )
        regime = (
            rng.choice(["calm", "Calm", "", "\U0001f600", "～", None])
            if series_id != 2
            else None
        )
        return (
            {"series_id": series_id, "date_id": date_id, "regime": regime}
            | factors
            | outcomes
        )

    def make_scoring_row(series_id: int, date_id: int) -> dict:
        lag_values = (
            rng.choice([0.0005, -0.0004, -0.03, rng.gauss(0, 0.01)])
            for _ in LAGGED_OUTCOMES
        )
        lags = {
            name: _maybe_corrupt(rng, value, 0.1)
            for name, value in zip(LAGGED_OUTCOMES, lag_values)
        }
        return (
            make_row(series_id, date_id)
            | lags
            | {"is_scored": rng.choice([True, False, None]), "received_at": LANDED_AT}
        )

    lengths = {
        1: 830,
        2: 90,
        3: 70,
        4: 30,
        5: 40,
        6: 12,
        7: 9,
        8: 6,
        9: 5,
        10: 2,
        -11: 1,
    }
    keys = [
        (series_id, 2 * step - step % 3)
        for series_id, length in lengths.items()
        for step in range(length)
    ]
    keys += [
        (12, date_id)
        for date_id in (
            -(2**63),
            -800_000,
            -7,
            -1,
            0,
            3,
            2_921_939,
            2_921_940,
            2**40,
            2**63 - 1,
        )
    ]
    scoring_keys = [(1, date_id) for date_id in (50, *range(1640, 1700))] + [
        (13, date_id) for date_id in range(30)
    ]
    scoring_keys += [
        (7, 16),
        (7, 17),
        (-11, 5),
        (12, -(2**63)),
        (12, 2**63 - 2),
        (12, 2**63 - 1),
    ]
    history = [make_row(*key) for key in [*keys, *rng.sample(keys, 40)]]
    return history, [
        make_scoring_row(*key) for key in [*scoring_keys, *rng.sample(scoring_keys, 12)]
    ]


def _make_factor_forecasts(rng: random.Random, history: list[dict]) -> list[dict]:
    def sample_predicted_return() -> float | None:
        return _maybe_corrupt(
            rng,
            rng.choice(
                [9.43717e-05, 0.0005, 0.0, rng.gauss(0, 0.01), rng.gauss(0, 0.01)]
            ),
            0.05,
        )

    def make_forecasts(series_id: int) -> dict:
        if series_id == 2:
            return {"p_up": 0.7, "boosted_pred": 0.003, "deep_pred": None}
        p_up = _maybe_corrupt(
            rng, rng.choice([0.515, 0.485, 0.5, 1.2, 0.8, rng.random()]), 0.05
        )
        return {
            "p_up": p_up,
            "boosted_pred": sample_predicted_return(),
            "deep_pred": sample_predicted_return(),
        }

    keys = [
        (row["series_id"], row["date_id"])
        for row in history
        if row["series_id"] == 2 or rng.random() < 0.9
    ]
    keys.append((99, 1))
    return [
        {"series_id": series, "date_id": day} | make_forecasts(series)
        for series, day in keys
        if series != 8
    ]


def _make_factor_files() -> list[dict]:
    label = "market_forward_excess_returns"
    csv_texts = (
        f'date_id,M1,regime,{label}\n0,1.5,calm ,0.01\n2, -2e-1 ,"a,b",\n\n0,+.5,,1.\n5000,1e999,x,NaN\n',
        f'"{label.upper()}",m1,M1,Date_Id,T1,id\r\n0.1,1,2,"2",n/a,7\r\n'
        '0.2,"1,000",3, +9 ,1,8\r\n1,2\r\n1,2,3,4,5,6,7\r\n',
        f"date_id,{label},V1\n1.0,1,1\n,1,1\n9223372036854775808,1,1\n-4,inf,0x10\n7,1d,１",
        f'date_id,{label},regime\n8,1,"say ""hi"""',
        f"date_id,{label},E3\n"
        + "".join(f"{day},0.1,\n" for day in range(120))
        + "120,0.1,4\n",
        f"date_id,{label}\n",
        f"m1,{label}\n1,2\n",
        "date_id,m1\n1,2\n",
        "\n\r\n",
        "",
        None,
    )
    return [
        {
            "series_id": 1,
            "file_name": "days.csv",
            "csv_text": text,
            "landed_at": LANDED_AT,
        }
        for text in csv_texts
    ]


def _make_requests() -> list[dict]:
    start, end = date(2020, 1, 1), date(2026, 1, 1)
    requests = [
        ("AAA", start, end, None, None, None),
        ("AAA", date.min, date.max, "cls", 180, 252),
        ("AAA", date(2025, 3, 1), date(2025, 9, 1), "reg", 30, 365),
        ("AAA", date(2025, 3, 1), date(2025, 9, 1), "reg", 1, 1),
        ("AAA", date(2025, 9, 1), date(2025, 3, 1), "reg", 30, 365),
        ("AAA", date(2025, 3, 1), date(2025, 3, 1), "cls", 30, 365),
        ("AAA", start, date(2020, 2, 2), "cls", 30, 365),
        ("AAA", None, end, "cls", 30, 365),
        ("AAA", start, None, "cls", 30, 365),
        ("AAA", start, end, "CLS", 30, 365),
        ("AAA", start, end, "cls", 0, 365),
        ("AAA", start, end, "cls", 30, -1),
        ("AAA", start, end, "cls", 2**31 - 1, 365),
        ("aaa", start, end, "cls", 30, 365),
        *(
            (market, start, end, model, 180, 365)
            for market in ("aaa ", "SHORT", "FLAT")
            for model in ("cls", "reg")
        ),
        *(
            (market, start, date(2025, 11, 20), "cls", 90, None)
            for market in ("WIPED", "DOUBLING", 'ㅎ/%=,"')
        ),
    ]
    columns = (
        "market",
        "start_date",
        "end_date",
        "model",
        "test_days",
        "annualization",
    )
    return [
        {"request_id": request_id, **dict(zip(columns, request))}
        for request_id, request in enumerate(requests)
    ]


def _make_blend_settings() -> list[dict]:
    columns = ("dead_zone", "gain", "w_classifier", "w_boosted", "w_deep")
    grid = (
        (0.015, 6.0, 0.7, 0.3, 0.0),
        (0.0, -3.0, 2.0, -1.5, 1.0),
        (0.02, 4.0, 0.0, 0.0, 0.0),
        (0.015, 6.0, 0.0, 1.0, 0.0),
        (math.nan, 6.0, 1.0, 0.0, 0.0),
        (0.01, 6.0, math.inf, 0.0, 0.0),
    )
    return [
        {"setting_id": setting_id, **dict(zip(columns, setting))}
        for setting_id, setting in enumerate(grid)
    ]
