"""Input tables for the built-in queries, and the models trained on them."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, equal_null, lit

from tripmart.llm.bpe import Vocabulary
from tripmart.llm.quality import QualityModel, fit_quality
from tripmart.llm.toxicity import ToxicityModel, fit_toxicity
from tripmart.sources.files import escape_glob

BYTE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table: ``documents``, ``labels``, ``benchmark`` or ``pages``."""
    return spark.read.parquet(f"{escape_glob(str(data_dir))}/{table_name}.parquet")


def get_tokenizer_path(filename: str, directory: str | None = None) -> Path:
    """Return the path to ``filename`` in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(directory or os.environ["TOKENIZER_DIR"]) / filename


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold. Null ids belong to no fold."""
    return equal_null(crc32(col("doc_id").cast("string")) % n_folds, lit(fold))


def label_is_held_out() -> Column:
    """Return whether a document is in the 20% test split held out from classifier training."""
    return in_fold(0, 5)


def load_byte_vocabulary() -> Vocabulary:
    """Load the multilingual byte-level vocabulary."""
    return Vocabulary.from_file(get_tokenizer_path(BYTE_RANKS_FILE))


def get_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier on ``labels.quality``."""
    return fit_quality(*_read_training_tables(spark, data_dir, "quality"))


def get_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity classifier on ``labels.toxic``."""
    return fit_toxicity(*_read_training_tables(spark, data_dir, "toxic"))


def _read_training_tables(
    spark: SparkSession, data_dir: str, label_col: str
) -> tuple[DataFrame, DataFrame]:
    labels = read_input(spark, data_dir, "labels").filter(~label_is_held_out())
    documents = read_input(spark, data_dir, "documents")
    return documents, labels.select("doc_id", col(label_col).alias("label"))
