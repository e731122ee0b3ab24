"""Test that per-group files written directly by tasks match those written through Hadoop."""

from datetime import date
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from tidewick.sources import sinks

# Synthetic market codes that exercise path escaping and CSV quoting edge cases.
MARKETS = ["AAA", "", " a/b ", "..", 'x,"y"\nz', "50%*", "원화=+", "#1"]


def read_part_files(output_dir: Path) -> dict[tuple[Path, str], bytes]:
    return {
        (file.parent.relative_to(output_dir), file.suffix): file.read_bytes()
        for file in output_dir.rglob("part-*")
    }


@pytest.mark.parametrize(
    ("write", "days"),
    [
        (partial(sinks.write_csv_per_group, order="day"), 120),
        (sinks.write_json_per_group, 1),
        (partial(sinks.write_text_per_group, text="note"), 1),
    ],
)
def test_direct_writes_match_hadoop_output_without_extra_files(
    spark, tmp_path, monkeypatch, write, days
):
    values = [None, 1e-7, -2.5, float("nan"), 1e21]
    notes = [None, "", " two\nlines "]
    rows = [
        (
            market,
            7,
            date.fromordinal(739_000 - day),
            values[(i + day) % 5],
            notes[(i + day) % 3],
        )
        for i, market in enumerate(MARKETS)
        for day in range(days)
    ]
    df = spark.createDataFrame(
        rows, "market STRING, run INT, day DATE, value DOUBLE, note STRING"
    )
    write(df, str(tmp_path / "by tasks"), ["market", "run"])
    assert len(list(tmp_path.glob("by tasks/*/*/*"))) == len(MARKETS)
    with pytest.raises(AnalysisException, match="already exists"):
        write(df, str(tmp_path / "by tasks"), ["market", "run"])

    monkeypatch.setattr(sinks, "mounted_path", lambda spark, path: None)
    write(df, str(tmp_path / "by hadoop"), ["market", "run"])
    assert read_part_files(tmp_path / "by tasks") == read_part_files(
        tmp_path / "by hadoop"
    )
