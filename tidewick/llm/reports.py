"""Reports that run each corpus operator on a full table in a data directory, with digests for texts and token ids."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewick.llm import byte_bpe
from tidewick.llm.exact_dedup import DigestIndex, deduplicate
from tidewick.llm.expressions import null_to_empty
from tidewick.llm.html_extraction import with_main_text
from tidewick.llm.language_id import fit_language_model, with_language
from tidewick.llm.line_dedup import remove_repeated_lines
from tidewick.llm.near_dedup import find_near_duplicates
from tidewick.llm.packing import assign_sequences, tokenize_into_pieces
from tidewick.llm.sharding import build_balanced_tree, with_shard, with_slot
from tidewick.llm.token_counts import build_single_token_index, with_token_count
from tidewick.llm.vocabularies import vocabulary_path
from tidewick.sources.tables import get_table_path
from tidewick.workspace import make_temp_path

# Storage size of a record, excluding its text.
RECORD_OVERHEAD_BYTES = 16

# Token id appended to each document in a packed sequence.
END_OF_DOCUMENT_ID = 2

# Gives each task enough text for most words to repeat, regardless of the session's input split size.
DOCUMENTS_PER_ENCODING_TASK = 50_000


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table with all its columns."""
    return spark.read.parquet(get_table_path(data_dir, "documents"))


def shard_placement(
    spark: SparkSession, data_dir: str, n_shards: int = 40
) -> DataFrame:
    """Return each document's shard and slot, and the shard it would be assigned if one shard were added."""
    tree = build_balanced_tree(n_shards)
    records = read_documents(spark, data_dir).select(
        "doc_id",
        (
            F.octet_length(null_to_empty("text")).cast("long") + RECORD_OVERHEAD_BYTES
        ).alias("size"),
        F.crc32(null_to_empty("text").cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    return with_shard(
        with_slot(with_shard(records, tree), tree),
        build_balanced_tree(n_shards + 1),
        output="grown_shard",
    )


def repeated_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of lines that line deduplication drops per document, and a digest of the remaining text."""
    cleaned = remove_repeated_lines(read_documents(spark, data_dir))
    return cleaned.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(null_to_empty("text"), 256).alias("kept_sha256"),
    )


def exact_duplicates(
    spark: SparkSession, data_dir: str, index_dir: str | None = None, waves: int = 2
) -> DataFrame:
    """Flag the document to keep among exact duplicates. With ``index_dir``, also deduplicate against earlier runs."""
    index = DigestIndex.open(spark, index_dir or make_temp_path(spark, "digest-index"))
    dedup_results = deduplicate(read_documents(spark, data_dir), index, waves)
    return dedup_results.withColumn("text_sha256", F.lower(F.hex("digest"))).drop(
        "digest"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and keep flag (five-word shingles, similarity threshold 0.75)."""
    return find_near_duplicates(read_documents(spark, data_dir))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    pages = with_main_text(spark.read.parquet(get_table_path(data_dir, "pages")))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. Training excludes the 25% ``held_out`` split, which never has null ids."""
    is_held_out = (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4
    ).eqNullSafe(2)
    docs = read_documents(spark, data_dir).withColumn("held_out", is_held_out)
    predictions = with_language(docs, fit_language_model(docs.filter("NOT held_out")))
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    context_length: int = 4096,
) -> DataFrame:
    """Return each document's size in bytes and SentencePiece tokens, and whether it exceeds ``context_length``."""
    token_index = build_single_token_index(
        vocabulary_path("piece_bpe_32k.model", tokenizer_dir)
    )
    return with_token_count(read_documents(spark, data_dir), token_index).select(
        "doc_id",
        F.octet_length(null_to_empty("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > context_length).alias("over_limit"),
    )


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return digests of each document's byte-level BPE token ids and of the bytes they decode to."""
    vocabulary = byte_bpe.Vocabulary.read(
        vocabulary_path("byte_bpe_50k.tiktoken", tokenizer_dir)
    )
    return byte_bpe.encode(
        _coalesce_for_encoding(read_documents(spark, data_dir)), vocabulary
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2("id_bytes", 256).alias("ids_sha256"),
        F.sha2(byte_bpe.decode("ids", vocabulary), 256).alias("decoded_sha256"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of every document piece in the 4,096-token training sequences."""
    return packing_manifest(read_documents(spark, data_dir), tokenizer_dir)


def packing_manifest(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return the position of every piece of ``docs``. A checksum replaces the token ids to avoid shuffling them."""
    tokenizer_path = vocabulary_path("word_bpe_49k.json", tokenizer_dir)
    pieces = tokenize_into_pieces(
        _coalesce_for_encoding(docs), tokenizer_path, END_OF_DOCUMENT_ID
    )
    assigned_pieces = assign_sequences(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )
    return assigned_pieces.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "cost",
    )


def _coalesce_for_encoding(docs: DataFrame) -> DataFrame:
    """Coalesce small partitions without a shuffle or idle cores, since a task encodes each distinct word only once."""
    n_cores = docs.sparkSession.sparkContext.defaultParallelism
    return docs.coalesce(max(n_cores, docs.count() // DOCUMENTS_PER_ENCODING_TASK))
