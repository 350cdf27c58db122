"""Toxicity scoring by k-nearest-neighbour voting, with the nearest labelled examples as evidence.

Texts are compared by the exact cosine similarity of their TF-IDF vectors. Terms are lowercase words
and their prefixes, which act as language-independent stems. Toxicity depends on only a few words,
so using every term would find neighbours that merely share a topic. Only terms significantly
associated with either label, by the log-likelihood ratio test, are therefore selected as features.
The rest of a text is pooled into one final dimension, which limits the weight of a single
incidental match in a long text.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, log, when

from tripmart.llm.block_max import BlockMaxIndex
from tripmart.llm.rows import (
    Batches,
    map_batches,
    temp_column_name,
    sanitised_text,
    with_batch_columns,
)
from tripmart.llm.training import (
    fit_calibration,
    deduplicate_examples,
    sample_labelled_examples,
    sigmoid,
)
from tripmart.llm.words import (
    WITHOUT_PUNCTUATION,
    TokenizedTexts,
    count_per_text,
    tokenize_texts,
)

THRESHOLD = 0.5

_EVIDENCE_TYPE = "array<struct<example_id: long, label: int, similarity: double>>"


@dataclass(frozen=True)
class ToxicityConfig:
    """Settings for the maximum sample size, feature selection and neighbour voting.

    A term needs a test statistic of at least ``min_association`` (10.83 corresponds to p = 0.001).
    Even common words reach that in large samples, so a term must also be ``min_ratio`` times as
    frequent in one class as in the other. The pooled dimension has a weight of ``pool_weight``
    times the square root of the word count. Each of the ``neighbours`` votes with a weight equal to
    its squared cosine similarity. The class prior adds one more vote with weight ``doubt``, which
    dominates when there are no close neighbours.
    """

    max_examples: int = 20_000
    min_association: float = 10.83
    min_ratio: float = 3.0
    stem_characters: int = 4
    pool_weight: float = 0.5
    neighbours: int = 15
    doubt: float = 0.1
    evidence: int = 3


@dataclass(frozen=True)
class Vectoriser:
    """TF-IDF vectoriser over the selected terms. ``rarity`` holds their corpus-wide IDF."""

    terms: pa.Array
    rarity: np.ndarray
    settings: ToxicityConfig

    def vectors(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return L2-normalised sparse vectors as arrays of row indices, term ids and weights.

        Texts that contain no selected term have no entries.
        """
        words = tokenize_texts(texts, WITHOUT_PUNCTUATION)
        _, rows, term_ids, counts = _count_terms(words, self.settings, self.terms)
        weights = (1 + np.log(counts)) * self.rarity[term_ids]

        unique_rows, starts = np.unique(rows, return_index=True)
        pool_weights = self.settings.pool_weight * np.sqrt(words.lengths[unique_rows])
        rows = np.insert(rows, starts, unique_rows)
        term_ids = np.insert(term_ids, starts, len(self.terms))
        weights = np.insert(weights, starts, pool_weights)
        return rows, term_ids, weights / np.sqrt(np.bincount(rows, weights**2))[rows]


@dataclass(frozen=True)
class ToxicityModel:
    """An index of labelled examples, with a logistic calibration from votes to probabilities."""

    settings: ToxicityConfig
    vectoriser: Vectoriser
    index: BlockMaxIndex
    toxic_ids: frozenset[int]
    toxic_share: float
    slope: float = 0.0
    intercept: float = 0.0

    def neighbours(self, texts: pa.Array, k: int) -> list[list[tuple[int, int, float]]]:
        """Return the id, label and cosine similarity of each text's ``k`` nearest examples."""
        rows, term_ids, weights = self.vectoriser.vectors(texts)
        offsets = rows.searchsorted(np.arange(len(texts) + 1))
        neighbour_lists = [[] for _ in range(len(texts))]
        for row in np.flatnonzero(np.diff(offsets)):
            row_slice = slice(offsets[row], offsets[row + 1])
            ids, similarities = self.index.nearest(
                term_ids[row_slice], weights[row_slice], k
            )
            neighbour_lists[row] = [
                (example_id, int(example_id in self.toxic_ids), similarity)
                for example_id, similarity in zip(
                    ids.tolist(), similarities.tolist(), strict=True
                )
            ]
        return neighbour_lists

    def vote(self, neighbours: list[tuple[int, int, float]]) -> float:
        """Return the weighted fraction of toxic votes, smoothed by the class prior."""
        votes = [(label, similarity**2) for _, label, similarity in neighbours]
        votes.append((self.toxic_share, self.settings.doubt))
        return sum(label * weight for label, weight in votes) / sum(
            weight for _, weight in votes
        )

    def judge(self, texts: pa.Array) -> tuple[np.ndarray, list]:
        """Return the toxicity score and supporting evidence for each text in a batch."""
        neighbour_lists = self.neighbours(texts, self.settings.neighbours)
        votes = np.array([self.vote(neighbours) for neighbours in neighbour_lists])
        evidence = [
            neighbours[: self.settings.evidence] for neighbours in neighbour_lists
        ]
        return sigmoid(self.slope * votes + self.intercept), evidence


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicityConfig = ToxicityConfig()
) -> ToxicityModel:
    """Fit and calibrate a model on a sample of labelled examples, where label 1 means toxic.

    Near-duplicates are removed first; otherwise ordinary words in a large duplicate group would
    become associated with its label. Document frequencies are computed over all of ``docs``.
    Calibration uses leave-one-out votes. With no examples, every text scores 0.5.
    """
    examples = deduplicate_examples(
        sample_labelled_examples(docs, labels, settings.max_examples)
    )
    toxic_ids = frozenset(
        examples.filter("label = 1").select("doc_id").toArrow()[0].to_pylist()
    )
    n_toxic = len(toxic_ids)
    n_examples = examples.count()
    terms = _select_discriminative_terms(
        examples, n_toxic, n_examples - n_toxic, settings
    )
    vectoriser = Vectoriser(terms, _compute_idf(docs, terms, settings), settings)
    index = _build_index(examples, vectoriser)
    prior = n_toxic / max(n_examples, 1)
    return _calibrate(
        ToxicityModel(settings, vectoriser, index, toxic_ids, prior), examples
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add the toxicity probability as ``score`` and the nearest examples as ``evidence``.

    Similarity ties are broken by the smaller example id. Texts with none of the model's terms,
    including null or empty ones, all get the same score and no evidence. Long texts are not
    truncated. All rows are preserved regardless of id, including duplicates. Empty input gives
    empty output, and existing ``score`` and ``evidence`` columns are replaced.
    """
    return with_batch_columns(
        docs, model.judge, f"score double, evidence {_EVIDENCE_TYPE}"
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return rows scoring below ``threshold`` unchanged, or all rows if no example is toxic."""
    if not model.toxic_ids:
        return docs
    score_col = temp_column_name()
    scored_df = with_batch_columns(
        docs, lambda texts: model.judge(texts)[:1], f"{score_col} double"
    )
    return scored_df.filter(col(score_col) < threshold).drop(score_col)


def _count_terms(
    words: TokenizedTexts, settings: ToxicityConfig, terms: pa.Array | None = None
) -> tuple:
    """Return ``terms`` (default: all observed terms), then row indices, term ids and counts."""
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(words.vocabulary), r"[\pP\pZ]+", ""
    )
    stems = pc.utf8_replace_slice(normalised, settings.stem_characters, 2**31, "*")
    candidates = pa.concat_arrays([normalised, stems])
    terms = candidates.unique() if terms is None else terms
    term_ids = pc.index_in(candidates, terms).fill_null(-1).to_numpy()
    term_ids = term_ids[np.concatenate([words.codes, words.codes + len(normalised)])]
    matched_indices = np.flatnonzero(term_ids >= 0)
    rows = words.owners.take(matched_indices, mode="wrap")
    return terms, *count_per_text(rows, term_ids[matched_indices], len(terms))


def _select_discriminative_terms(
    examples: DataFrame, n_toxic: int, n_clean: int, settings: ToxicityConfig
) -> pa.Array:
    """Return the terms significantly associated with either label, in sorted order."""

    def count_by_label(batches: Batches) -> Iterator[list]:
        for batch in batches:
            words = tokenize_texts(batch["text"], WITHOUT_PUNCTUATION)
            terms, rows, term_ids, _ = _count_terms(words, settings)
            is_toxic = batch["label"].to_numpy()[rows] == 1
            ids_by_label = (term_ids[is_toxic], term_ids[~is_toxic])
            yield [
                terms,
                *(np.bincount(ids, minlength=len(terms)) for ids in ids_by_label),
            ]

    toxic_count = F.sum("toxic")
    clean_count = F.sum("clean")
    total_toxic = lit(n_toxic)
    total_clean = lit(n_clean)
    association = 2 * (
        _entropy(total_toxic, total_clean)
        - _entropy(toxic_count, clean_count)
        - _entropy(total_toxic - toxic_count, total_clean - clean_count)
    )
    rates = toxic_count * total_clean, clean_count * total_toxic
    meets_min_ratio = greatest(*rates) >= settings.min_ratio * least(*rates)
    selected_df = (
        map_batches(examples, count_by_label, "term string, toxic long, clean long")
        .groupBy("term")
        .agg(when(meets_min_ratio, association).alias("association"))
        .filter(col("association") >= settings.min_association)
        .select("term")
    )
    return selected_df.toArrow()["term"].cast(pa.large_string()).combine_chunks().sort()


def _entropy(count_a: Column, count_b: Column) -> Column:
    """Return the unnormalised entropy of two counts: their entropy multiplied by their sum."""
    counts = (count_a + count_b, count_a, count_b)
    xlogx_sum, xlogx_a, xlogx_b = (
        count * log(greatest(count, lit(1))) for count in counts
    )
    return xlogx_sum - xlogx_a - xlogx_b


def _compute_idf(
    docs: DataFrame, terms: pa.Array, settings: ToxicityConfig
) -> np.ndarray:
    def count_docs(batches: Batches) -> Iterator[list]:
        doc_freqs = np.zeros(len(terms), np.int64)
        for batch in batches:
            words = tokenize_texts(batch[0], WITHOUT_PUNCTUATION)
            _, _, term_ids, _ = _count_terms(words, settings, terms)
            doc_freqs += np.bincount(term_ids, minlength=len(terms))
        yield [np.arange(len(terms)), doc_freqs]

    counts_df = map_batches(
        docs.select(sanitised_text()), count_docs, "term long, docs long"
    )
    totals = dict(counts_df.groupBy("term").sum("docs").collect())
    doc_freqs = np.array([totals[term_id] for term_id in range(len(terms))])
    return 1 + np.log((1 + docs.count()) / (1 + doc_freqs))


def _build_index(examples: DataFrame, vectoriser: Vectoriser) -> BlockMaxIndex:
    def to_postings(batches: Batches) -> Iterator[list]:
        for batch in batches:
            rows, term_ids, weights = vectoriser.vectors(batch["text"])
            yield [batch["doc_id"].take(rows), term_ids, weights]

    postings = map_batches(
        examples, to_postings, "doc_id long, term int, weight double"
    ).toArrow()
    doc_ids, term_ids, weights = (column.to_numpy() for column in postings.columns)
    return BlockMaxIndex(doc_ids, term_ids, weights, len(vectoriser.terms) + 1)


def _calibrate(model: ToxicityModel, examples: DataFrame) -> ToxicityModel:
    k = model.settings.neighbours

    def vote_leave_one_out(batches: Batches) -> Iterator[list]:
        for batch in batches:
            results = model.neighbours(batch["text"], k + 1)
            votes = [
                model.vote(
                    [neighbour for neighbour in neighbours if neighbour[0] != doc_id][
                        :k
                    ]
                )
                for doc_id, neighbours in zip(
                    batch["doc_id"].to_pylist(), results, strict=True
                )
            ]
            yield [votes, batch["label"]]

    scores = map_batches(
        examples, vote_leave_one_out, "vote double, label int"
    ).toArrow()
    slope, intercept = fit_calibration(
        scores["vote"].to_numpy(), scores["label"].to_numpy()
    )
    return replace(model, slope=slope, intercept=intercept)
