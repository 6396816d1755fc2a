"""Database reads: key ranges counted on a Spark view, and options recorded by a stand-in for the session.

No database is involved. All rows are made up for the tests.
"""

from __future__ import annotations

from unittest.mock import MagicMock

from salesdeck.sources.jdbc import key_ranges, read_table


def rows_per_range(spark, keys, rows_per_task) -> list[int]:
    """Rows that meet each condition, after checking that every row meets exactly one."""
    table = spark.createDataFrame([(k,) for k in keys], "id long")
    table.createOrReplaceTempView("keyed_rows")
    ranges = key_ranges(lambda sql: spark.sql(sql).collect(), "keyed_rows", "id", rows_per_task)
    found = [[r.id for r in table.where(condition).collect()] for condition in ranges]
    in_order = lambda ids: sorted(ids, key=lambda k: (k is not None, k or 0))
    assert not ranges or in_order(k for ids in found for k in ids) == in_order(keys)
    return [len(ids) for ids in found]


def test_ranges_hold_equal_numbers_of_rows(spark):
    assert rows_per_range(spark, range(1, 101), 25) == [25, 25, 25, 25, 0]


def test_gaps_and_far_keys_do_not_crowd_a_range(spark):
    keys = [-5, *range(1_000, 1_060), *range(5_000_000, 5_000_040), 10**12]
    sizes = rows_per_range(spark, keys, 20)
    assert max(sizes) <= 20 and len(sizes) <= 8


def test_a_frequent_key_and_missing_keys_have_their_own_ranges(spark):
    assert rows_per_range(spark, [1, 2, *[7] * 50, 8, 9, None, None, None], 10) == [2, 50, 2, 3]
    assert rows_per_range(spark, [*[7] * 20, None], 10) == [20, 1]


def test_small_and_empty_tables_are_not_split(spark):
    assert rows_per_range(spark, [1, 2, None], 3) == []
    assert rows_per_range(spark, [None] * 5, 3) == []
    assert rows_per_range(spark, [], 3) == []


def stand_in(*answers) -> MagicMock:
    """A session whose queries give these answers in turn."""
    spark = MagicMock()
    spark.read.format.return_value.options.return_value.load.return_value.collect.side_effect = answers
    return spark


def test_tasks_read_their_ranges():
    spark = stand_in([(1, 4, 4)], [(0, 1), (1, 1), (2, 1), (3, 1)])
    read_table(spark, "jdbc:made-up", "ventas", {"user": "reader"}, partition_by="id", rows_per_task=2)
    call = spark.read.jdbc.call_args
    assert call.args == ("jdbc:made-up", "ventas")
    assert call.kwargs["predicates"] == ["id < 3", "id >= 3", "id IS NULL"]
    assert call.kwargs["properties"] == {"preferTimestampNTZ": "true", "user": "reader"}


def test_small_tables_take_one_task():
    for arguments in ({}, {"partition_by": "id"}):
        spark = stand_in([(7, 7, 1)])
        read_table(spark, "jdbc:made-up", "ventas", **arguments)
        assert not spark.read.jdbc.called
        assert spark.read.format.return_value.options.call_args.kwargs["dbtable"] == "ventas"


def test_times_are_read_without_a_zone():
    spark = stand_in([(1, 9, 9)])
    read_table(spark, "jdbc:made-up", "ventas", {"user": "reader"}, partition_by="id")
    for call in spark.read.format.return_value.options.call_args_list:
        assert (call.kwargs["preferTimestampNTZ"], call.kwargs["user"]) == ("true", "reader")
