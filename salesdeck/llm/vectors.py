"""Reading vectors for the operators that compare them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesdeck.llm.tables import keyed_rows


def usable_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Columns id and vector (array of double) of the vectors that can be compared.

    Null and empty vectors, those with null or non-finite components, and those of another length than most
    are left out. Null and repeated ids: see `tables.keyed_rows`.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    rows = keyed_rows(df, id_col, vector_col, "vector").select("id", F.col("vector").cast("array<double>").alias("vector"))
    rows = rows.where((F.size("vector") > 0) & finite)
    length = rows.agg(F.mode(F.size("vector"), True)).first()[0]
    return rows.where(F.size("vector") == F.lit(length))


def whole_numbers(vector_col: str, scale: int) -> F.Column:
    """The vector with each component x as floor(scale * x), which makes its inner products exact; null where x is not finite."""

    def rounded(x: F.Column) -> F.Column:
        x = x.cast("double")
        return F.when(~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))), F.floor(x * scale))

    return F.transform(vector_col, rounded)


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """The vectors of an Arrow column as the rows of a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1) if len(column) else np.empty((0, 0))
