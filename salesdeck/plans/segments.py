"""Customer segments for campaigns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesdeck.operators.order_statistics import smallest_at
from salesdeck.plans.kpis import purchase_behaviour
from salesdeck.plans.sales import ACTIVE_YEARS
from salesdeck.session import run_folder
from salesdeck.sources.tables import Sources

MEASURES = {"recencia": "ultima_compra", "frecuencia": "pedidos", "monto": "gasto"}


def rfm_segments(src: Sources, years=ACTIVE_YEARS, scores: int = 5) -> DataFrame:
    """Every customer's score, from 1 (worst) up, for how recently, how often and for how much it bought.

    A score is 1 + the whole part of ``scores`` times the share of customers that are strictly worse, so equal values
    score alike. It is higher than s exactly if s / ``scores`` of all customers are worse: if the value lies above the
    one at that place in the order. So four exact order statistics per measure score everyone, without ranking anyone.
    """
    bought = purchase_behaviour(src, years).select("idcliente", "ultima_compra", "pedidos", F.coalesce("gasto", F.lit(0)).cast("decimal(28,2)").alias("gasto"))
    folder = f"{run_folder(src.spark, 'rfm')}/customers"
    bought.write.parquet(folder)
    customers = src.spark.read.schema(bought.schema).parquet(folder)
    n = customers.count()
    found = customers
    for score, measure in MEASURES.items():
        limits = smallest_at(customers, measure, [-(-s * n // scores) for s in range(1, scores)]) if n else []
        found = found.withColumn(score, sum(((F.col(measure) > F.lit(v)).cast("int") for v in limits), F.lit(1)))
    return found
