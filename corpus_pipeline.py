"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate and tokenize raw documents.

Each stage consumes the previous stage's output. All stages except the last only filter rows and
preserve any extra columns, regardless of name. Null text is treated as empty and long text is never
truncated. Every stage supports null ids and empty input.

The classifiers are trained on the documents and labels in ``sf_dir``, so their scores do not depend
on upstream filtering.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from tripmart.llm import bpe, inputs
from tripmart.llm.decontamination import decontaminate
from tripmart.llm.near_duplicates import drop_near_duplicates
from tripmart.llm.quality import filter_by_quality
from tripmart.llm.toxicity import drop_toxic
from tripmart.session import scratch_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a quality score < 0.3. Duplicate rows are kept or dropped together."""
    return filter_by_quality(docs, inputs.get_quality_model(spark, sf_dir))


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score >= 0.5. Duplicate rows are kept or dropped together."""
    return drop_toxic(docs, inputs.get_toxicity_model(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the lowest id, per near-duplicate cluster (80% 5-word shingle overlap)."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing benchmark passages. Duplicate rows are kept or dropped together."""
    return decontaminate(docs, inputs.read_input(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens`` columns, overwriting them if they already exist."""
    encoded_df = bpe.encode(docs, inputs.load_byte_vocabulary())
    return encoded_df.withColumn("n_tokens", size("token_ids").cast("long"))


STAGES = [
    ("quality", filter_quality),
    ("toxicity", filter_toxicity),
    ("near_duplicates", deduplicate),
    ("decontamination", drop_benchmark_leaks),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages, materializing each result as Parquet in the shared directory."""
    docs = inputs.read_input(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = scratch_table(stage(spark, docs, sf_dir), name)
    return docs
