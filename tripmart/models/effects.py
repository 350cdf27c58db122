"""Ridge regression on categorical factors, fitted in one pass.

The model is a baseline plus one effect per factor, chosen by the row's level of that factor. Its
normal equations are built from counts per pair of levels, using one grouped aggregation. Their size
depends on factor cardinality, not row count. MLlib's regression on one-hot vectors finds the same
fit, but takes several passes and builds a vector for every trip.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate, combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lit

from tripmart.functions.columns import alias_columns
from tripmart.functions.labels import literal_at
from tripmart.functions.numbers import as_double

# Limit on total levels across all factors. At this size, the normal equations take 32 MB.
MAX_LEVELS = 2048

# Round effects so predictions don't depend on floating-point summation order.
_DECIMAL_PLACES = 7


@dataclass(frozen=True, eq=False)
class Factor:
    """A categorical feature whose ``level`` is an integer from 0 to ``size - 1``.

    ``shrinkage`` is the ridge penalty: the row count at which a level's effect is shrunk by half.
    """

    level: Column
    size: int
    shrinkage: float


@dataclass(frozen=True, eq=False)
class EffectsModel:
    """A fitted additive model. Levels not seen in training have zero effect."""

    baseline: float
    effects: dict[Factor, np.ndarray]

    def prediction(self) -> Column:
        """Return the prediction as a column expression, so scoring needs no join or Python UDF."""
        terms = (
            literal_at(factor.level.cast("int"), effects)
            for factor, effects in self.effects.items()
        )
        return sum(terms, start=lit(self.baseline))


def fit_effects(
    df: DataFrame, target: Column, factors: Sequence[Factor], default: float
) -> EffectsModel:
    """Fit ``target`` by ridge regression. If ``df`` is empty, the model predicts ``default``."""
    *offsets, n_levels = accumulate((factor.size for factor in factors), initial=0)
    if len(factors) < 2 or n_levels > MAX_LEVELS:
        raise ValueError(
            f"Expected two or more factors with at most {MAX_LEVELS} levels in all."
        )
    counts, sums = _aggregate_level_pairs(df, target, factors, offsets, n_levels)

    # Every level is paired once with each of the other factors.
    level_counts = counts.sum(axis=1) / (len(factors) - 1)
    level_sums = sums.sum(axis=1) / (len(factors) - 1)
    observed = np.flatnonzero(level_counts)
    baseline = level_sums.sum() / level_counts.sum() if observed.size else default

    shrinkage = np.repeat([f.shrinkage for f in factors], [f.size for f in factors])
    gram = counts + np.diag(level_counts + shrinkage)
    effects = np.zeros(n_levels)
    effects[observed] = np.linalg.solve(
        gram[np.ix_(observed, observed)],
        (level_sums - baseline * level_counts)[observed],
    )
    factor_effects = np.split(effects.round(_DECIMAL_PLACES), offsets[1:])
    return EffectsModel(
        round(float(baseline), _DECIMAL_PLACES),
        dict(zip(factors, factor_effects, strict=True)),
    )


def _aggregate_level_pairs(
    df: DataFrame,
    target: Column,
    factors: Sequence[Factor],
    offsets: Sequence[int],
    n_levels: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return symmetric matrices of row counts and target sums for each pair of levels."""
    levels = {
        f"level_{index}": factor.level.cast("int") + offsets[index]
        for index, factor in enumerate(factors)
    }
    cells = [
        col(row) * n_levels + col(column) for row, column in combinations(levels, 2)
    ]
    totals = (
        df.select(as_double(target).alias("target"), *alias_columns(levels))
        .select("target", explode(array(*cells)).alias("cell"))
        .groupBy("cell")
        .agg(count("*").alias("row_count"), F.sum("target").alias("target_sum"))
        .toArrow()
    )

    def to_symmetric_matrix(column: str) -> np.ndarray:
        upper = np.zeros((n_levels, n_levels))
        upper.flat[totals["cell"].to_numpy()] = totals[column].to_numpy()
        return upper + upper.T

    return to_symmetric_matrix("row_count"), to_symmetric_matrix("target_sum")
