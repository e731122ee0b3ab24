"""Builders for small test corpora. All text, languages and malformed data are synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = {
    "aa": "ka lo mi tu ne sa ri".split(),
    "bb": "sch ung ber keit öl zw ra".split(),
    "cc": "да ло ви ну ет ск".split(),
}

# Intermediate and output column names used by the operators, plus two names that require quoting.
CLASHING_NAMES = (
    "row document key result keep_runs n_lines position shard slot stripe shift shard_position count node component "
    "digest pool identity copies cost offset sequence_id n_tokens score spans lang_pred draw words fingerprint "
    "kept Rank a.b `quoted`"
).split()


def generate_text(seed: int, n_words: int, language: str = "aa") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "x",
    "  two  spaces   and\ttabs \r\n\v\f end  ",
    "It's we'll THEY'RE 12345 3.14 ... !!! ` `a` ```",
    "<s> </s> <unk> <|endoftext|> a<|startoftext|>b <0x0A>",
    "naïve café é ́ ﬁ İ ΟΔΟΣ ▁ ▁▁x  \x00 \x1c",
    "no break     x 　　y \x85z",
    "漢字かな交じり文 😀👍🏽 العربية",
    "a" * 3001,
    " " * 700 + "=" * 1500,
    generate_text(1, 900).replace(" ", ""),
    generate_text(2, 30_000),
]
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (None, "no id here"),
    (50, "said twice"),
    (50, "said twice"),
    (50, "same id"),
]


def documents(
    spark: SparkSession, rows: Iterable[tuple], n_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` or ``(doc_id, text, lang)`` tuples."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).repartition(n_partitions)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add a constant column for each name that could collide with an operator's own columns."""
    return df.withColumns(dict.fromkeys(CLASHING_NAMES, F.lit("mine")))


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples in a deterministic, null-safe order."""
    return sort_rows(tuple(row) for row in df.select(*columns).collect())


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=repr)
