"""The scheduled refresh: stage the sources once, rebuild the five datasets, publish each.

Staging copies every source table once per run into the run's own folder,
and every dataset of that run reads the staged copies, so the five published
tables describe one consistent snapshot of the operational data even while
the database keeps changing.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesdeck.plans import customers, sales
from salesdeck.plans.quality import data_quality_report
from salesdeck.sources.schemas import SOURCE_SCHEMAS, SOURCE_TABLES
from salesdeck.sources.snapshots import Published, audit_frame, publish, read_published
from salesdeck.sources.tables import Sources

log = logging.getLogger(__name__)

# Independent copy or publish jobs submitted at the same time.
DEFAULT_PARALLELISM = 4

STAGE_SCHEMA = T.StructType(
    [
        T.StructField("tabla", T.StringType(), False),
        T.StructField("filas", T.LongType(), False),
        T.StructField("filas_escritas", T.LongType(), False),
        T.StructField("columnas", T.IntegerType(), False),
    ]
)

# The published datasets, in publishing order, with the function building each.
DATASETS: dict[str, Callable[[Sources], DataFrame]] = {
    "sales_headers": sales.sales_headers,
    "retail_lines": sales.retail_lines,
    "first_purchase": customers.first_purchase,
    "customer_dimension": customers.customer_dimension,
    "commercial_calendar": sales.commercial_calendar,
}


def _stage_one(src: Sources, name: str, stage_dir: str) -> tuple[tuple, DataFrame]:
    spark = src.spark
    path = f"{stage_dir.rstrip('/')}/{name}"
    observed = Observation(f"stage_{name}")
    src[name].observe(observed, F.count(F.lit(1)).alias("filas")).write.mode("errorifexists").parquet(path)
    copy = spark.read.schema(SOURCE_SCHEMAS[name]).parquet(path)
    return (name, int(observed.get["filas"]), copy.count(), len(copy.columns)), copy


def stage_sources(
    src: Sources, stage_dir: str, tables=SOURCE_TABLES, parallelism: int = DEFAULT_PARALLELISM
) -> tuple[DataFrame, Sources]:
    """Copy each source table once into ``stage_dir`` and return (report, staged sources).

    Values are copied unchanged. The report has one row per table: rows read
    (observed during the copy), rows in the staged copy and its column count.
    The copies are independent Spark jobs and are submitted ``parallelism`` at
    a time, so small tables do not leave the cluster idle.
    """
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        results = list(pool.map(lambda name: _stage_one(src, name, stage_dir), tables))
    report = [row for row, _ in results]
    staged = {row[0]: copy for row, copy in results}
    return src.spark.createDataFrame(report, STAGE_SCHEMA), Sources(staged)


def refresh_all(
    src: Sources,
    target_root: str,
    stage_dir: str,
    datasets: dict[str, Callable[[Sources], DataFrame]] | None = None,
    parallelism: int = DEFAULT_PARALLELISM,
    quality_target: str | None = None,
    format: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Rebuild and publish every dataset from one staged snapshot; one audit row per published table.

    A dataset whose build or write fails keeps its previous snapshot and gets
    no audit row; the others are still published. Datasets are published
    concurrently, as independent jobs over the same staged copies. With
    ``quality_target``, the data-quality report of the staged snapshot is
    published there first, so every refresh leaves the counts of broken
    relations it was built from. ``format`` and ``options`` are those of the
    published datasets.
    """
    datasets = datasets or DATASETS
    _, staged = stage_sources(src, stage_dir, parallelism=parallelism)
    if quality_target is not None:
        publish(data_quality_report(staged), quality_target, name="data_quality_report")

    def publish_one(item) -> Published | None:
        name, build = item
        try:
            return publish(build(staged), f"{target_root.rstrip('/')}/{name}", name, format, **(options or {}))
        except Exception:
            log.exception("refresh of %s failed; its previous snapshot stays published", name)
            return None

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        done = [r for r in pool.map(publish_one, datasets.items()) if r is not None]
    return audit_frame(src.spark, done)


def read_target(spark: SparkSession, target_root: str, name: str, format: str = "parquet") -> DataFrame | None:
    """The current published snapshot of dataset ``name`` below ``target_root``."""
    return read_published(spark, f"{target_root.rstrip('/')}/{name}", format=format)
