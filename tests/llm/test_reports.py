"""End-to-end report and pipeline tests against reference SQL, tokenizer libraries and held-out labels."""

import hashlib
import html
import re
import zlib

import duckdb
import numpy as np
import pandas as pd
import pytest
import tiktoken
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from tests.comparing import assert_same_rows, to_sorted_pandas
from tests.llm.building import (
    CLASHING_NAMES,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    collect_sorted_tuples,
    with_clashing_columns,
)
from tidewick.llm import reports, reports_sql
from tidewick.llm.byte_bpe import Vocabulary
from tidewick.llm.kernels.pre_tokens import SPLIT_PATTERN
from tidewick.llm.vocabularies import vocabulary_path
from tidewick.workspace import stage_as_parquet


@pytest.fixture(scope="module")
def docs(medium_dir) -> pd.DataFrame:
    return pd.read_parquet(f"{medium_dir}/documents.parquet").sort_values(
        "doc_id", ignore_index=True
    )


@pytest.mark.parametrize(
    ("report", "sql"),
    [
        pytest.param(
            reports.repeated_line_removal, reports_sql.REPEATED_LINE_REMOVAL, id="lines"
        ),
        pytest.param(
            reports.exact_duplicates, reports_sql.EXACT_DUPLICATES, id="exact"
        ),
        pytest.param(
            reports.near_duplicate_groups, reports_sql.NEAR_DUPLICATE_GROUPS, id="near"
        ),
    ],
)
def test_report_matches_sql(spark, medium_dir, docs, report, sql):
    with duckdb.connect() as connection:
        assert_same_rows(
            report(spark, medium_dir),
            connection.register("documents", docs).sql(sql).to_arrow_table(),
        )


def test_shard_placement(spark, medium_dir, docs):
    placements = to_sorted_pandas(reports.shard_placement(spark, medium_dir), "doc_id")
    utf8_texts = docs["text"].str.encode("utf-8")
    assert placements[["size", "text_crc32"]].values.tolist() == [
        [len(text) + 16, zlib.crc32(text)] for text in utf8_texts
    ]
    assert set(placements["shard"]) == set(range(40))
    assert set(placements.query("shard != grown_shard")["grown_shard"]) == {40}


def test_token_counts(spark, medium_dir, docs):
    model = SentencePieceProcessor(
        model_file=str(vocabulary_path("piece_bpe_32k.model"))
    )
    counts = to_sorted_pandas(reports.token_counts(spark, medium_dir), "doc_id")
    expected = [
        [len(ids), len(ids) > 4096] for ids in model.encode(docs["text"].tolist())
    ]
    assert counts[["n_tokens", "over_limit"]].values.tolist() == expected


def test_byte_bpe_round_trip(spark, medium_dir, docs):
    ranks = Vocabulary.read(vocabulary_path("byte_bpe_50k.tiktoken")).ranks
    reference_tokenizer = tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    payload_pairs = (
        (np.array(reference_tokenizer.encode_ordinary(text), "<u4"), text.encode())
        for text in docs["text"]
    )
    digests = to_sorted_pandas(
        reports.byte_bpe_round_trip(spark, medium_dir), "doc_id"
    )[["ids_sha256", "decoded_sha256"]]
    assert digests.values.tolist() == [
        [hashlib.sha256(payload).hexdigest() for payload in pair]
        for pair in payload_pairs
    ]


def test_packed_pieces(spark, medium_dir, docs):
    tokenizer = Tokenizer.from_file(str(vocabulary_path("word_bpe_49k.json")))
    encoded = (
        np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4")
        for text in docs["text"]
    )
    expected = [
        zlib.crc32(ids[start : start + 4096])
        for ids in encoded
        for start in range(0, len(ids), 4096)
    ]
    pieces = to_sorted_pandas(
        reports.packed_pieces(spark, medium_dir), "doc_id", "start"
    )
    sequence_lengths = pieces.groupby("sequence_id")["length"].sum()
    assert pieces["ids_crc32"].tolist() == expected
    assert sequence_lengths.max() <= 4096 and sequence_lengths.mean() > 0.985 * 4096


def test_page_texts_match_article_content(spark, medium_dir):
    def extract_article_text(page: str) -> str:
        blocks = re.split(
            r"</?(?:p|h1|br)>",
            re.sub("</?b>", "", re.search("<article>(.*)</article>", page, re.S)[1]),
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    pages = pd.read_parquet(f"{medium_dir}/pages.parquet").sort_values("page_id")
    assert to_sorted_pandas(reports.page_texts(spark, medium_dir), "page_id")[
        "text"
    ].tolist() == [*map(extract_article_text, pages["html"])]


def test_predicts_held_out_languages_without_label_leakage(spark, docs, tmp_path):
    held_out = docs["doc_id"].map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 4 == 2
    )
    docs.assign(lang=docs["lang"].mask(held_out, "zz")).to_parquet(
        tmp_path / "documents.parquet"
    )
    predictions = to_sorted_pandas(
        reports.language_predictions(spark, str(tmp_path)), "doc_id"
    )
    assert predictions["held_out"].equals(held_out) and "zz" not in set(
        predictions["lang_pred"]
    )
    assert (predictions["lang_pred"] == docs["lang"])[held_out].mean() > 0.97


def test_each_stage_processes_previous_stage_output(spark):
    clean_rows = [
        (100 + i, generate_text(100 + i, 60, language), language)
        for i, language in enumerate(["aa", "bb"] * 10)
    ]
    footer = generate_text(7, 300)
    rows_with_footer = [
        (200 + i, f"{generate_text(200 + i, 20)}\n{footer}", None) for i in range(3)
    ]
    duplicate_rows = [
        (199, footer, "aa"),
        (300, clean_rows[0][1], "aa"),
        (301, f"{clean_rows[1][1]} und", "bb"),
        clean_rows[2],
    ]
    rows = [*EDGE_CASE_ROWS, *clean_rows, *rows_with_footer, *duplicate_rows]
    stage_dfs = [
        with_clashing_columns(documents(spark, rows)).withColumn(
            "n_chars", F.lit(None).cast("long")
        )
    ]
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(stage_as_parquet(stage(spark, stage_dfs[-1], ""), name))
    input_df, language_id_df, line_deduped_df, deduped_df, packed_df = stage_dfs

    assert (
        input_df.dtypes
        == language_id_df.dtypes
        == line_deduped_df.dtypes
        == deduped_df.dtypes
    )
    assert (
        language_id_df.where("doc_id < 4").isEmpty()
        and language_id_df.where("doc_id >= 100").count() == 27
    )
    assert line_deduped_df.count() == language_id_df.count() - 1
    assert collect_sorted_tuples(
        line_deduped_df.where(F.col("text").endswith(footer)), "doc_id"
    ) == [(202,)]
    deduped_rows = deduped_df.collect()
    assert sorted(row.doc_id for row in deduped_rows if (row.doc_id or 0) >= 100) == [
        *range(100, 120),
        200,
        201,
        202,
    ]
    assert all(
        row.n_chars == len(row.text)
        and {row[name] for name in CLASHING_NAMES} == {"mine"}
        for row in deduped_rows
    )
    assert collect_sorted_tuples(
        packed_df.where("start = 0"), "doc_id"
    ) == collect_sorted_tuples(deduped_df, "doc_id")


def test_pipeline_handles_empty_input(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
