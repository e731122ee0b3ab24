"""Word-level and document-level language identification for text that may be code-switched.

The model is a linear-chain conditional random field (Lafferty et al., 2001) with affix, n-gram and lexicon features
and learned transitions. Training needs only document-level labels: documents are split into passages, which are
shuffled into synthetic code-switched text. Shards of that text are fitted in parallel and their weights averaged
(Mann et al., 2009). Words are labelled with the forward-backward algorithm.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewick.llm.batches import limit_arrow_batches
from tidewick.llm.expressions import let, with_struct_fields
from tidewick.llm.kernels.crf import (
    NON_LETTER_PATTERN,
    label_texts,
    init_weights,
    train,
)
from tidewick.workspace import (
    checkpoint_and_count,
    checkpoint_df,
    get_shuffle_partitions,
    repartition_by_keys,
)

UNDETERMINED = "und"

MAX_LANGUAGES = 500
MAX_LEXICON_WORD_CHARS = 40
PASSAGE_WORDS = range(3, 40)
WORDS_PER_SHARD = 100_000
PARTS_PER_MERGE = 8


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model: languages in alphabetical order, a lexicon of common words for each, and the CRF weights."""

    languages: list[str]
    lexicons: list[pa.Array]
    weights: np.ndarray


def fit_language_model(
    labelled_df: DataFrame,
    max_documents: int = 400,
    lexicon_size: int = 1000,
    epochs: int = 2,
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``, using the full text of at most ``max_documents`` documents per language.

    Sampling is by text hash, so duplicates count once and row order does not matter. Rows with no letters, or whose
    ``lang`` is null or ``und``, are ignored. If no rows remain, the model has no languages.
    """
    sample_df = checkpoint_df(
        _sample_per_language(labelled_df, max_documents).select(
            "lang", "draw", F.split("text", r"\s+").alias("words")
        )
    )
    word_counts = dict(
        sample_df.groupBy("lang")
        .agg(F.sum(F.size("words")))
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(word_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    languages = sorted(word_counts)
    weights = init_weights(len(word_counts))
    if not languages:
        return LanguageModel([], [], weights)
    common_words = _build_lexicons(sample_df, lexicon_size)
    lexicons = [
        pa.array(common_words.get(language, []), pa.large_string())
        for language in languages
    ]

    def fit_shard(passages: pa.Table) -> pa.Table:
        passages = passages.sort_by("draw")
        labels = np.searchsorted(languages, passages["lang"].to_pylist())
        shard_weights = train(
            passages["passage"].combine_chunks(), labels, lexicons, epochs
        ).ravel()
        return pa.table(
            {
                "position": np.flatnonzero(shard_weights),
                "weight": shard_weights[shard_weights != 0],
            }
        )

    n_shards = math.ceil(sum(word_counts.values()) / WORDS_PER_SHARD)
    sharded_df = repartition_by_keys(
        _split_into_passages(sample_df).withColumn(
            "shard", F.pmod("draw", F.lit(n_shards))
        ),
        "shard",
    )
    shard_weights_df = sharded_df.groupBy("shard").applyInArrow(
        fit_shard, "position BIGINT, weight FLOAT"
    )
    # Collects at most one row per model weight to the driver.
    avg_weights = (
        shard_weights_df.groupBy("position")
        .agg((F.sum("weight") / n_shards).alias("weight"))
        .toArrow()
    )
    weights.put(avg_weights["position"].to_numpy(), avg_weights["weight"].to_numpy())
    return LanguageModel(languages, lexicons, weights)


def with_language(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``spans`` columns, computed only from the full ``text``.

    The score is the expected fraction of words in the predicted language; ties are broken alphabetically. Each span
    holds the ``lang`` of consecutive words and their ``start`` and ``length`` in characters. Texts that are null or
    have no letters get ``und`` with score 0 and no spans, as do all texts if the model has no languages. Rows,
    including duplicates, are labelled independently without a shuffle.
    """
    limit_arrow_batches(docs_df.sparkSession)
    result_type = "STRUCT<shares ARRAY<DOUBLE>, spans ARRAY<STRUCT<label INT, start BIGINT, length BIGINT>>>"
    # Safe to broadcast: the number of weights per language does not depend on corpus size.
    broadcast_model = docs_df.sparkSession.sparkContext.broadcast(
        (model.weights, model.lexicons)
    )
    languages = F.lit(model.languages).cast("array<string>")

    @F.arrow_udf(result_type)
    def label_words(texts: pa.Array) -> pa.Array:
        return label_texts(texts, *broadcast_model.value)

    def decode_label(span: Column) -> Column:
        return span.withField("lang", languages[span["label"]]).dropFields("label")

    def build_prediction(result: Column) -> Column:
        score = F.coalesce(F.array_max(result["shares"]), F.lit(0.0))
        language = F.element_at(
            languages, F.array_position(result["shares"], score).cast("int")
        )
        return F.struct(
            F.when(score > 0, language).otherwise(UNDETERMINED).alias("lang_pred"),
            score.alias("score"),
            F.when(score > 0, F.transform(result["spans"], decode_label))
            .otherwise(F.array())
            .alias("spans"),
        )

    return with_struct_fields(
        docs_df,
        let(
            label_words("text") if model.languages else F.lit(None).cast(result_type),
            build_prediction,
        ),
    )


def filter_by_language_score(
    docs_df: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows, unchanged, whose predicted language scores at least ``min_score``.

    Texts with no letters are always dropped. If the model has no languages, all other rows are kept.
    """
    if not model.languages:
        return docs_df.filter(_has_letter())
    scored_df = with_language(docs_df.select(F.struct("*").alias("row"), "text"), model)
    return scored_df.filter(
        (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    ).select("row.*")


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _sample_per_language(labelled_df: DataFrame, max_documents: int) -> DataFrame:
    """Sample the distinct texts with the smallest hashes in each language. Only the sampled texts are shuffled."""
    hashed_df = labelled_df.select(
        F.col("lang").cast("string"), "text", F.xxhash64("text").alias("draw")
    )
    valid_df = hashed_df.filter((F.col("lang") != UNDETERMINED) & _has_letter())
    sample_keys_df = _top_n_per_language(
        valid_df.select("lang", "draw").distinct(), max_documents, F.col("draw")
    )
    return valid_df.join(
        checkpoint_and_count(sample_keys_df).for_join, ["lang", "draw"], "left_semi"
    ).distinct()


def _build_lexicons(sample_df: DataFrame, lexicon_size: int) -> dict[str, list[str]]:
    """Return each language's top ``lexicon_size`` words by document frequency, requiring at least two documents."""
    words_df = sample_df.select(
        "lang", "draw", F.explode(F.array_distinct("words")).alias("word")
    )
    normalized_df = words_df.withColumn(
        "word", F.regexp_replace(F.lower("word"), NON_LETTER_PATTERN, "")
    )
    doc_freq_df = normalized_df.groupBy("lang", "word").agg(
        F.count_distinct("draw").alias("documents")
    )
    eligible_df = doc_freq_df.filter(
        (F.col("documents") > 1) & F.length("word").between(1, MAX_LEXICON_WORD_CHARS)
    )
    top_words_df = _top_n_per_language(
        eligible_df, lexicon_size, F.desc("documents"), F.col("word")
    )
    return dict(
        top_words_df.groupBy("lang").agg(F.sort_array(F.collect_list("word"))).collect()
    )


def _top_n_per_language(df: DataFrame, n: int, *order: Column) -> DataFrame:
    """Return the top ``n`` rows per language, ranking in salted stages so each task merges only a few buckets."""
    levels = math.ceil(
        math.log(get_shuffle_partitions(df.sparkSession), PARTS_PER_MERGE)
    )
    salts = (
        F.pmod(F.xxhash64(*df.columns), F.lit(PARTS_PER_MERGE**level))
        for level in range(levels, 0, -1)
    )
    for partition_cols in [*(["lang", salt] for salt in salts), ["lang"]]:
        rank = F.row_number().over(Window.partitionBy(*partition_cols).orderBy(*order))
        df = df.withColumn("rank", rank).filter(F.col("rank") <= n).drop("rank")
    return df


def _split_into_passages(sample_df: DataFrame) -> DataFrame:
    """Split documents into passages of a per-document length, each with a pseudorandom sort key in ``draw``."""
    passage_size = (
        PASSAGE_WORDS.start + F.pmod("draw", F.lit(len(PASSAGE_WORDS)))
    ).cast("int")
    starts = F.sequence(F.lit(1), F.size("words"), passage_size)
    passages = F.transform(
        starts, lambda start: F.array_join(F.slice("words", start, passage_size), " ")
    )
    passages_df = sample_df.select(
        "lang", "draw", F.posexplode(passages).alias("position", "passage")
    )
    return passages_df.select(
        "lang", "passage", F.xxhash64("lang", "draw", "position").alias("draw")
    )
