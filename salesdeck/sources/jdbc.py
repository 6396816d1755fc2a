"""Reading source tables from the operational database over JDBC.

Large tables are read in parallel by ranges of an integer key, so no single
connection streams a whole fact table. The database counts rows by key first,
and the ranges are cut to hold about equal numbers of rows: gaps in the keys
and keys with many rows don't leave some tasks with most of the table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from salesdeck.sources.schemas import PARTITION_KEYS, SOURCE_TABLES
from salesdeck.sources.tables import Sources, conform


# Database times carry no zone; read otherwise, they would shift where the zones of the JVM and the session differ.
ZONELESS_TIMES = {"preferTimestampNTZ": "true"}

# Rows that one task reads, so that tasks keep their size as a table grows. How many of them query the database at
# the same time is set by the cores of the session.
ROWS_PER_TASK = 1_000_000


def read_query(spark: SparkSession, url: str, sql: str, properties: Mapping[str, str] | None = None) -> DataFrame:
    """The result of ``sql`` run in the database (a single partition)."""
    return spark.read.format("jdbc").options(url=url, query=sql, **{**ZONELESS_TIMES, **(properties or {})}).load()


def key_ranges(run: Callable[[str], Sequence], table: str, key: str, rows_per_task: int = ROWS_PER_TASK) -> list[str]:
    """Conditions on ``key`` that split a table into ranges of at most ``rows_per_task`` rows; none for a small table.

    ``run`` gives the rows of a query. Every row meets exactly one condition, also one that is added meanwhile; rows
    without a key have their own. Only the rows of one key, or those without any, may exceed the limit. What is
    fetched are counts per cell, a few for each task.
    """
    lowest, highest, size = run(f"SELECT MIN({key}) AS lowest, MAX({key}) AS highest, COUNT(*) AS held FROM {table}")[0]
    if lowest is None or size <= rows_per_task:
        return []

    def cells(low: int, high: int, rows: int) -> Iterator[tuple[int, int]]:
        """First key and number of rows of each cell; cells with too many rows are counted again in finer ones."""
        width = -(-(high - low + 1) // max(1_000, 4 * rows // rows_per_task))
        cell = f"FLOOR(({key} - {low}) / {width})"
        counts = run(f"SELECT {cell} AS cell, COUNT(*) AS held FROM {table} WHERE {key} BETWEEN {low} AND {high} GROUP BY {cell}")
        for number, held in sorted((int(number), int(held)) for number, held in counts):
            first = low + number * width
            if held > rows_per_task and width > 1:
                yield from cells(first, min(first + width - 1, high), held)
            else:
                yield first, held

    starts, total = [], 0
    for first, held in cells(int(lowest), int(highest), int(size)):
        if not starts or total + held > rows_per_task:
            starts.append(first)
            total = 0
        total += held
    between = [f"{key} >= {a} AND {key} < {b}" for a, b in zip(starts[1:], starts[2:])]
    ends = [f"{key} < {starts[1]}", *between, f"{key} >= {starts[-1]}"] if len(starts) > 1 else [f"{key} IS NOT NULL"]
    return [*ends, f"{key} IS NULL"]


def read_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    partition_by: str | None = None,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """A whole table, read by ranges of ``partition_by`` when given."""
    props = {**ZONELESS_TIMES, **(properties or {})}
    if partition_by:
        ranges = key_ranges(lambda sql: read_query(spark, url, sql, props).collect(), table, partition_by, rows_per_task)
        if ranges:
            return spark.read.jdbc(url, table, predicates=ranges, properties=props)
    return spark.read.format("jdbc").options(url=url, dbtable=table, **props).load()


def jdbc_sources(
    spark: SparkSession,
    url: str,
    properties: Mapping[str, str] | None = None,
    table_names: Mapping[str, str] | None = None,
    rows_per_task: int = ROWS_PER_TASK,
) -> Sources:
    """All source tables from the database, conformed to the declared schemas.

    ``table_names`` maps a source name to the database table when they differ.
    """
    table_names = table_names or {}
    frames = {
        name: read_table(
            spark,
            url,
            table_names.get(name, name),
            properties,
            PARTITION_KEYS.get(name),
            rows_per_task,
        )
        for name in SOURCE_TABLES
    }
    return Sources({name: conform(name, df) for name, df in frames.items()})
