"""Small DataFrame helpers shared by operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def side_by_side(*single_rows: DataFrame) -> DataFrame:
    """Join one-row aggregates into one row without a cross join.

    The rows are stacked (each filling only its own columns) and folded with
    a global max, which ignores the NULLs that stacking adds. Column names
    must differ between the inputs.
    """
    stacked = single_rows[0]
    for part in single_rows[1:]:
        stacked = stacked.unionByName(part, allowMissingColumns=True)
    return stacked.agg(*[F.max(c).alias(c) for c in stacked.columns])
