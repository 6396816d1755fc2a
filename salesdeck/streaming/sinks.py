"""Sinks of streams: a keyed change log for aggregations, and tables that are added to together.

An update-mode streaming aggregation emits, per micro-batch, the new value of
every key it touched. Each micro-batch is written to its own new folder and
then recorded in a commit log; a key's current value is its row from the
latest committed batch. A batch replayed after a failure writes a fresh
folder and commits again with the same batch id and the same rows, and the
reader keeps one attempt per batch id, so a restart neither loses nor
duplicates rows. Nothing is overwritten or deleted in place.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType(), False),
        T.StructField("attempt", T.StringType(), False),
        T.StructField("compacted", T.BooleanType(), True),
    ]
)


class _CommitLog:
    """Which batches below ``path`` are complete, and the attempts that wrote them."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    @property
    def _commits(self) -> str:
        return f"{self.path}/_commits"

    def _commit(self, spark: SparkSession, batch_id: int, attempt: str, compacted: bool = False) -> None:
        spark.createDataFrame([(batch_id, attempt, compacted)], _COMMIT_SCHEMA).coalesce(1).write.mode("append").json(
            self._commits
        )

    def _read_commits(self, spark: SparkSession) -> DataFrame | None:
        try:
            commits = spark.read.schema(_COMMIT_SCHEMA).json(self._commits)
            return commits if commits.limit(1).collect() else None
        except Exception as exc:  # nothing committed yet
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return None
            raise


class BatchTables(_CommitLog):
    """Tables below ``path`` that each batch adds rows to; its rows count once all its tables are written."""

    def attempts(self, spark: SparkSession, before: int | None = None) -> dict[int, str]:
        """The attempt that counts of every committed batch, or of those before a batch, in order."""
        commits = self._read_commits(spark)
        if commits is None:
            return {}
        commits = commits if before is None else commits.where(F.col("batch_id") < before)
        return {b: a for b, a in commits.groupBy("batch_id").agg(F.max("attempt")).orderBy("batch_id").collect()}

    def write(self, rows: DataFrame, table: str, batch_id: int, attempt: str, *partition_by: str) -> None:
        rows.write.partitionBy(*partition_by).parquet(f"{self.path}/{table}/batch_id={batch_id}/attempt={attempt}")

    def read(self, spark: SparkSession, table: str, schema: T.StructType, attempts: Mapping[int, str]) -> DataFrame:
        """The rows that the given attempts wrote to a table."""
        if not attempts:
            return spark.createDataFrame([], schema)
        full = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType()), T.StructField("attempt", T.StringType())])
        rows = spark.read.schema(full).parquet(f"{self.path}/{table}")
        return rows.where(F.col("attempt").isin(*attempts.values())).select(*schema.fieldNames())

    def commit(self, spark: SparkSession, batch_id: int, attempt: str) -> None:
        self._commit(spark, batch_id, attempt)


class KeyedChangeLog(_CommitLog):
    """Change log of one keyed table at ``path``."""

    def __init__(self, path: str, keys: Sequence[str]):
        super().__init__(path)
        self.keys = list(keys)

    @property
    def _changes(self) -> str:
        return f"{self.path}/changes"

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """``foreachBatch`` handler: append the batch's rows, then commit it."""
        attempt = uuid.uuid4().hex
        batch.write.mode("errorifexists").parquet(f"{self._changes}/batch_id={batch_id}/attempt={attempt}")
        spark = batch.sparkSession
        self._commit(spark, int(batch_id), attempt, compacted=False)

    def compact(self, spark: SparkSession, schema: T.StructType) -> None:
        """Write the current value of every key as one compacted batch.

        Readers then start from the latest compaction and only read batches
        committed after it, so reading cost stays bounded however long the
        stream has run. Earlier folders stay in place; removing them is left
        to the storage retention policy.
        """
        commits = self._read_commits(spark)
        if commits is None:
            return
        latest = commits.agg(F.max("batch_id")).first()[0]
        current = self.current(spark, schema)
        attempt = uuid.uuid4().hex
        current.write.mode("errorifexists").parquet(f"{self._changes}/batch_id={latest}/attempt={attempt}")
        self._commit(spark, int(latest), attempt, compacted=True)

    def current(self, spark: SparkSession, schema: T.StructType) -> DataFrame:
        """The latest committed row of every key (``schema`` is the rows' schema)."""
        commits = self._read_commits(spark)
        if commits is None:
            return spark.createDataFrame([], schema)
        commits = commits.withColumn("compacted", F.coalesce("compacted", F.lit(False)))
        base = commits.where("compacted").agg(F.max("batch_id")).first()[0]
        if base is not None:
            base_attempt = (
                commits.where(F.col("compacted") & (F.col("batch_id") == base)).agg(F.max("attempt")).first()[0]
            )
            chosen = commits.where(F.col("batch_id") > base).where(~F.col("compacted"))
            chosen = chosen.groupBy("batch_id").agg(F.max("attempt").alias("attempt"))
            chosen = chosen.unionByName(spark.createDataFrame([(int(base), base_attempt)], "batch_id long, attempt string"))
        else:
            chosen = commits.groupBy("batch_id").agg(F.max("attempt").alias("attempt"))
        full_schema = T.StructType(
            [*schema.fields, T.StructField("batch_id", T.LongType()), T.StructField("attempt", T.StringType())]
        )
        rows = spark.read.schema(full_schema).parquet(self._changes).join(chosen, ["batch_id", "attempt"], "left_semi")
        values = [c for c in schema.fieldNames() if c not in self.keys]
        latest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
        return latest.select(*self.keys, *[F.col(f"_v.{c}").alias(c) for c in values])
