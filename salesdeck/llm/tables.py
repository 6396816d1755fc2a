"""Small helpers that the operators share: their input columns and their intermediate tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesdeck.session import run_folder


#: Rows that Python workers get at once while an intermediate table is written. Texts are long, and each worker holds a few copies.
ROWS_AT_ONCE = 1_000
_BATCH = "spark.sql.execution.arrow.maxRecordsPerBatch"


def keyed_rows(df: DataFrame, id_col: str, value_col: str, value_name: str) -> DataFrame:
    """Columns `id` and `value_name`, one row per id; other columns are left behind.

    Rows without an id are left out. If several rows share an id, the greatest value stands for it,
    so that results do not depend on the order of rows; the grouping runs only if ids do repeat.
    """
    rows = df.select(F.col(id_col).cast("long").alias("id"), F.col(value_col).alias(value_name)).where("id is not null")
    repeated = rows.groupBy("id").count().where("count > 1").limit(1).count()
    return rows.groupBy("id").agg(F.max(value_name).alias(value_name)) if repeated else rows


def written(df: DataFrame, name: str, rows_at_once: int = ROWS_AT_ONCE) -> DataFrame:
    """The rows of df, written once to the shared checkpoint folder and read back.

    Later steps read the files, so nothing is computed twice and lost executors cost no rework.
    Python workers get `rows_at_once` rows at a time.
    """
    spark = df.sparkSession
    path, usual = f"{run_folder(spark, name)}/rows", spark.conf.get(_BATCH)
    spark.conf.set(_BATCH, min(int(usual), rows_at_once) if int(usual) > 0 else rows_at_once)
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_BATCH, usual)
    return spark.read.schema(df.schema).parquet(path)
