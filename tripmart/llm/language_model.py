"""Train a log-bilinear language model on a corpus and use it to score documents.

Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end token. The network
predicts symbols: the most frequent words each have a dedicated symbol, and the rest are hashed by
prefix into shared classes. Within a class, word probabilities use add-one smoothing, with one
pseudocount reserved for unseen words. Probabilities are therefore normalised over a vocabulary
that grows with the corpus, while the network size stays fixed.
"""

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    crc32,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    pmod,
    substring,
    xxhash64,
    zeroifnull,
)

from tripmart.llm.log_bilinear import LogBilinearNetwork
from tripmart.llm.rows import Batches, map_batches, sanitised_text, with_batch_columns
from tripmart.llm.training import MODEL_STATE_SCHEMA, average_state
from tripmart.llm.words import TokenizedTexts, lengths_to_offsets, tokenize_texts
from tripmart.session import scratch_table

# Words are never empty, so the empty string is a safe end token. Its symbol also pads contexts.
END_TOKEN = ""
END_SYMBOL = 0

_CLASS_CHARACTERS = 2
_MAX_COMMON_WORD_LENGTH = 24


@dataclass(frozen=True)
class LanguageModelConfig:
    """Model size and training hyperparameters.

    The top ``own_symbols`` words get dedicated symbols, and the rest share ``classes`` symbols.
    Training runs over ``steps`` disjoint shards, averaging the per-task networks after each one.
    Words with a frequency of at least 1 / ``common_words`` are sent to every task, so there are at
    most ``common_words`` of them. Counts for the remaining words are joined, with no hot keys left.
    """

    context: int = 2
    dimensions: int = 16
    own_symbols: int = 512
    classes: int = 512
    steps: int = 3
    common_words: int = 2**21


@dataclass(frozen=True)
class Lexicon:
    """Common words and their counts. The first ``own_symbols`` words have dedicated symbols."""

    words: pa.Array
    counts: np.ndarray
    own_symbols: int
    classes: int

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's symbol and its index in the lexicon (-1 if absent)."""
        indices = pc.index_in(words, self.words).fill_null(-1).to_numpy()
        prefixes = pc.utf8_slice_codeunits(
            words, 0, _CLASS_CHARACTERS
        ).dictionary_encode()
        hashes = np.array(
            [zlib.crc32(prefix.encode()) for prefix in prefixes.dictionary.to_pylist()]
        )
        class_symbols = (
            self.own_symbols + hashes[prefixes.indices.to_numpy()] % self.classes
        )
        return (
            np.where(
                (indices >= 0) & (indices < self.own_symbols), indices, class_symbols
            ),
            indices,
        )


@dataclass(frozen=True)
class LanguageModel:
    """A network with materialised token ``counts`` and smoothed counts per symbol (``shares``)."""

    counts: DataFrame
    n_tokens: int
    n_distinct: int
    lexicon: Lexicon
    shares: np.ndarray
    network: LogBilinearNetwork


def fit_language_model(
    docs: DataFrame, config: LanguageModelConfig = LanguageModelConfig()
) -> LanguageModel:
    """Fit a language model on all tokens in ``docs``, including those in duplicate rows.

    Token counts are exact, and ties are broken lexicographically. The network weights depend
    slightly on the input partitioning. Empty input leaves the network untrained.
    """
    counts = scratch_table(_count_tokens(docs), "token_counts")
    n_tokens, n_distinct = counts.agg(
        coalesce(F.sum("count"), lit(0)), count("*")
    ).first()
    lexicon = _build_lexicon(counts, n_tokens, config)
    symbol_counts = _compute_smoothed_counts(counts, lexicon)
    network = LogBilinearNetwork.untrained(
        symbol_counts / symbol_counts.sum(), config.context, config.dimensions
    )
    for step in range(config.steps):
        shard = docs.filter(pmod(xxhash64("doc_id"), lit(config.steps)) == step)
        network = _train(shard, lexicon, network, step)
    return LanguageModel(counts, n_tokens, n_distinct, lexicon, symbol_counts, network)


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return one row of scores per row of ``docs``, including duplicates and rows with null ids.

    - ``doc_id`` and ``n_tokens``, which is 1 for a null or empty text.
    - ``n_known``: the number of tokens that were seen in training.
    - ``score``: the model's log10 probability of the text.
    - ``unigram_score``: the log10 probability under an add-one unigram baseline.
    - ``perplexity``: the model's per-token perplexity.

    Texts are not truncated, empty input gives empty output, and other columns are ignored.
    """
    lexicon = model.lexicon
    network = model.network
    log_symbol_counts = np.log10(model.shares)

    def score_batch(texts: pa.Array) -> list:
        tokens = _tokenise(texts)
        symbols, indices = (
            values[tokens.codes] for values in lexicon.look_up(tokens.vocabulary)
        )
        is_rare = indices < 0
        counts = np.where(is_rare, 0, lexicon.counts[indices])
        contexts = _build_contexts(symbols, tokens, network.context)
        log_prob_per_count = (
            network.log_probabilities(contexts, symbols) / np.log(10)
            - log_symbol_counts[symbols]
        )
        n_rare, *sums = (
            np.add.reduceat(values, tokens.offsets[:-1])
            for values in (
                is_rare,
                counts > 0,
                np.log10(counts + 1),
                log_prob_per_count,
            )
        )
        rare_words = tokens.vocabulary.take(tokens.codes[is_rare]).cast(pa.string())
        return [
            tokens.lengths,
            *sums,
            pa.ListArray.from_arrays(lengths_to_offsets(n_rare), rare_words),
        ]

    schema = "n_tokens long, n_known long, log_counts double, per_share double, rare array<string>"
    partial_scores = with_batch_columns(
        docs.select("doc_id", "text"), score_batch, schema
    ).drop("text")
    with_row_ids = partial_scores.withColumn("row", monotonically_increasing_id())
    partial_scores = scratch_table(with_row_ids, "token_scores")
    rare_word_stats = (
        partial_scores.select("row", explode("rare").alias("word"))
        .join(model.counts, "word")
        .groupBy("row")
        .agg(
            count("*").alias("n_rare"), F.sum(log10(col("count") + 1)).alias("log_rare")
        )
    )
    log_counts = col("log_counts") + zeroifnull("log_rare")
    log_normaliser = math.log10(model.n_tokens + model.n_distinct + 1)
    score = log_counts + col("per_share")
    return partial_scores.join(rare_word_stats, "row", "left").select(
        "doc_id",
        "n_tokens",
        (col("n_known") + zeroifnull("n_rare")).alias("n_known"),
        score.alias("score"),
        (log_counts - col("n_tokens") * log_normaliser).alias("unigram_score"),
        F.pow(10, -score / col("n_tokens")).alias("perplexity"),
    )


def _tokenise(texts: pa.Array) -> TokenizedTexts:
    words = tokenize_texts(pc.ascii_lower(texts))
    return TokenizedTexts(
        pa.concat_arrays(
            [words.vocabulary, pa.array([END_TOKEN], words.vocabulary.type)]
        ),
        np.insert(words.codes, words.offsets[1:], len(words.vocabulary)),
        words.offsets + np.arange(len(words.offsets)),
    )


def _build_contexts(
    symbols: np.ndarray, tokens: TokenizedTexts, context_size: int
) -> np.ndarray:
    """Return the ``context_size`` symbols preceding each token, most recent first."""
    positions = tokens.positions
    lags = range(1, context_size + 1)
    return np.stack(
        [np.where(positions < lag, END_SYMBOL, np.roll(symbols, lag)) for lag in lags],
        axis=1,
    )


def _count_tokens(docs: DataFrame) -> DataFrame:
    def count_batch_tokens(batches: Batches) -> Iterator[list]:
        for batch in batches:
            tokens = _tokenise(batch[0])
            yield [tokens.vocabulary, np.bincount(tokens.codes)]

    batch_counts = map_batches(
        docs.select(sanitised_text()), count_batch_tokens, "word string, count long"
    )
    return batch_counts.groupBy("word").agg(F.sum("count").alias("count"))


def _build_lexicon(
    counts: DataFrame, n_tokens: int, config: LanguageModelConfig
) -> Lexicon:
    is_frequent = col("count") >= n_tokens / config.common_words
    is_short = octet_length("word") <= _MAX_COMMON_WORD_LENGTH
    is_end = col("word") == END_TOKEN
    common_words = (
        counts.filter(is_frequent & is_short | is_end)
        .withColumn("is_end", is_end)
        .toArrow()
        .sort_by(
            [("is_end", "descending"), ("count", "descending"), ("word", "ascending")]
        )
    )
    if not n_tokens:
        common_words = pa.table({"word": [END_TOKEN], "count": [0]})
    words = common_words["word"].combine_chunks().cast(pa.large_string())
    n_dedicated = min(config.own_symbols, len(words))
    return Lexicon(words, common_words["count"].to_numpy(), n_dedicated, config.classes)


def _compute_smoothed_counts(counts: DataFrame, lexicon: Lexicon) -> np.ndarray:
    """Sum the add-one smoothed word counts per symbol, plus one per class for unseen words."""
    dedicated = slice(lexicon.own_symbols)
    prefix = substring("word", 1, _CLASS_CHARACTERS).cast("binary")
    counts_by_class = dict(
        counts.filter(~col("word").isin(lexicon.words[dedicated].to_pylist()))
        .groupBy(crc32(prefix) % lexicon.classes)
        .agg(F.sum(col("count") + 1))
        .collect()
    )
    class_totals = [
        counts_by_class.get(class_id, 0) for class_id in range(lexicon.classes)
    ]
    return np.concatenate([lexicon.counts[dedicated], class_totals]) + 1


def _train(
    docs: DataFrame, lexicon: Lexicon, network: LogBilinearNetwork, seed: int
) -> LogBilinearNetwork:
    """Train a copy of the network on each partition and average the resulting states."""

    def train_partition(batches: Batches) -> Iterator[list]:
        local_network = network.with_state(network.state)
        n_tokens = 0
        rng = np.random.default_rng([seed, TaskContext.get().partitionId()])
        for batch in batches:
            tokens = _tokenise(batch[0])
            symbols = lexicon.look_up(tokens.vocabulary)[0][tokens.codes]
            local_network.learn(
                _build_contexts(symbols, tokens, local_network.context), symbols, rng
            )
            n_tokens += len(symbols)
        if n_tokens:
            yield [[n_tokens], [local_network.state]]

    states = map_batches(
        docs.select(sanitised_text()), train_partition, MODEL_STATE_SCHEMA
    )
    return network.with_state(average_state(states, network.state))
