"""Ordering a dataset for export.

Published tables keep no row order, so datasets are not sorted by default.
When a consumer needs sorted files, the sort is a distributed range sort
with a unique tie-break, so equal keys land in a deterministic order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sorted_desc(df: DataFrame, key: str, tiebreak: Sequence[str]) -> DataFrame:
    """``df`` ordered by ``key`` descending (NULLs last), then ``tiebreak`` ascending."""
    return df.orderBy(F.desc_nulls_last(key), *[F.asc_nulls_last(c) for c in tiebreak])
