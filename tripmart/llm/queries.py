"""Predefined queries that apply each corpus operator to a full input table."""

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    col,
    crc32,
    lit,
    sha2,
    size,
)

from tripmart.llm import bpe, quality, toxicity
from tripmart.llm.decontamination import contamination_report
from tripmart.llm.inputs import (
    WORD_TOKENIZER_FILE,
    load_byte_vocabulary,
    in_fold,
    label_is_held_out,
    get_quality_model,
    read_input,
    get_tokenizer_path,
    get_toxicity_model,
)
from tripmart.llm.language_model import fit_language_model, score_documents
from tripmart.llm.licenses import scan_licenses
from tripmart.llm.minhash import SimilarityConfig
from tripmart.llm.near_duplicates import near_duplicate_groups
from tripmart.llm.page_archives import archive_pages, read_archived_pages
from tripmart.llm.token_shards import read_token_shards, write_token_shards
from tripmart.session import make_temp_path

# Equivalent DuckDB queries for the output columns that can be computed in SQL.
SQL_FOLDER = Path(__file__).parent / "sql"

BASE_PHRASES = ("cc by", "general public license", "all rights reserved")
END_ID = 1


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a model trained on six of seven folds.

    ``base_score`` is the baseline from an add-one unigram model of the same ``train_tokens``.
    """
    documents = _read_texts(spark, data_dir)
    is_held_out = in_fold(2, 7)
    model = fit_language_model(documents.filter(~is_held_out))
    return score_documents(documents, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte-level token count and digests of its ids and decoded text."""
    vocabulary = load_byte_vocabulary()
    encoded = bpe.encode(_read_texts(spark, data_dir), vocabulary)
    token_ids_csv = array_join(col("token_ids").cast("array<string>"), ",")
    return bpe.decode(encoded, vocabulary).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(token_ids_csv, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and where each document contains a benchmark passage."""
    return contamination_report(
        _read_texts(spark, data_dir), read_input(spark, data_dir, "benchmark")
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives and read the records back."""
    archive_dir = make_temp_path(spark, "archives")
    archive_pages(read_input(spark, data_dir, "pages"), archive_dir)
    return read_archived_pages(spark, archive_dir)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether its label was held out."""
    scored = toxicity.score_toxicity(
        _read_texts(spark, data_dir), get_toxicity_model(spark, data_dir)
    )
    return _select_predictions(scored, toxicity.THRESHOLD)


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected licences and positions of exact ``BASE_PHRASES`` matches."""
    base_notices = F.filter(
        "notices",
        lambda notice: notice.phrase.isin(*BASE_PHRASES) & (notice.edits == 0),
    )
    return (
        scan_licenses(_read_texts(spark, data_dir))
        .withColumn("base", base_notices)
        .select(
            "doc_id",
            "n_words",
            size("base").cast("long").alias("n_base"),
            array_min("base.word").alias("first_word"),
            array_max("base.word").alias("last_word"),
            array_join(array_sort(array_distinct("base.label")), ",").alias(
                "base_labels"
            ),
            array_join("licenses", ",").alias("labels"),
            "score",
        )
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using three-word shingles and an 85% Jaccard threshold."""
    return near_duplicate_groups(
        _read_texts(spark, data_dir), SimilarityConfig(shingle_words=3, percent=85)
    )


def token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token shards, read them back, and return each document's offset and checksum."""
    shard_dir = make_temp_path(spark, "token_shards")
    tokenizer_path = get_tokenizer_path(WORD_TOKENIZER_FILE)
    write_token_shards(
        _read_texts(spark, data_dir), shard_dir, tokenizer_path, END_ID, by_word=True
    )
    tokenized_docs = read_token_shards(spark, shard_dir)
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of high quality and whether its label was held out."""
    scored = quality.score_quality(
        _read_texts(spark, data_dir), get_quality_model(spark, data_dir)
    )
    return _select_predictions(scored, quality.THRESHOLD)


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "documents").select("doc_id", "text")


def _select_predictions(scored: DataFrame, threshold: float) -> DataFrame:
    return scored.select(
        "doc_id",
        label_is_held_out().alias("held_out"),
        "score",
        (col("score") >= threshold).cast("int").alias("predicted"),
    )
