"""Map codes, indices and value ranges to labels."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    get,
    lit,
    map_from_arrays,
    try_element_at,
    when,
)

from tripmart.functions.columns import ColumnOrName, as_column


def array_literal(values: Sequence) -> Column:
    """Build one array literal of numbers or strings. ``F.lit`` on a list builds one per element."""
    return lit(np.asarray(values))


def literal_at(index: ColumnOrName, values: Sequence) -> Column:
    """Return the element of ``values`` at the zero-based ``index``, or null for a null index."""
    return get(array_literal(values), index)


def code_label(
    code: ColumnOrName, labels: Mapping[int, str], default: str | None = None
) -> Column:
    """Map ``code`` to its label, falling back to ``default`` for null and unmapped codes."""
    if not labels:
        return lit(default)
    lookup = map_from_arrays(
        array_literal(list(labels)), array_literal(list(labels.values()))
    )
    return coalesce(try_element_at(lookup, code), lit(default))


@dataclass(frozen=True)
class LabelledBins:
    """Contiguous bins, defined by a mapping from upper bound to label."""

    upper_limits: Mapping[float, str]
    above: str
    include_limit: bool = False

    def label(self, value: ColumnOrName) -> Column:
        """Return the label of the bin containing ``value``, or null for a null value."""
        value = as_column(value)
        label = when(value.isNull(), None)
        for limit, name in sorted(self.upper_limits.items()):
            label = label.when(
                value <= limit if self.include_limit else value < limit, name
            )
        return label.otherwise(self.above)
