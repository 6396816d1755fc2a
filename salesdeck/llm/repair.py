"""Finding what is wrong with the structure of conversations, and repairing it with the cheapest edits.

Window functions find the faults of each turn. What matters for the repair, one character per turn, is gathered for each
conversation; `repair_costs` chooses its edits, which are then applied to the texts by a join. Texts are never gathered.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesdeck.llm.repair_costs import LETTERS, cheapest_repairs
from salesdeck.llm.tables import written

_SPACE = " \t\n\v\f\r"
_EDITS = "conv_id long, cost long, audit string, edits array<struct<place: int, role: string>>"


@dataclass(frozen=True)
class RepairedConversations:
    """`report`: a row per conversation with its faults and edits; `turns`: the repaired conversations."""

    report: DataFrame
    turns: DataFrame


def _judged(turns: DataFrame) -> DataFrame:
    """All turns with their `place` (from 0), the first of the faults that they have, and the symbol that repairs go by."""
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), *(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text"))).where("conv_id is not null")
    ordered = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    initial = F.left("role", F.lit(1))
    rows = rows.withColumns(
        {
            "place": F.row_number().over(ordered) - 1,
            "illegal": ~F.concat(F.lag(initial).over(ordered), initial).isin("su", "ua", "au"),
            "new_turn": F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(ordered)),
            "end": F.right(F.rtrim("text", F.lit(_SPACE)), F.lit(1)),
        }
    )
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("place")) > 1
    fault = F.when(F.col("end") == "", "blank").when(earlier, "duplicate").when(~F.col("end").isin(".", "!", "?"), "truncated")
    kept = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    rows = rows.withColumn("fault", fault)
    symbol = F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper(kept)).otherwise(kept)
    return rows.withColumn("symbol", symbol).drop("end")


def _chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = pa.array([None, None, "user", "assistant"])  # by state; START stands for turns that keep their role
    for batch in batches:
        found = cheapest_repairs(batch.column("symbols").to_pylist())
        text = np.frombuffer(LETTERS.encode(), np.uint8)[found.letters].tobytes().decode()
        left = found.letters != LETTERS.index("D")
        ends = np.r_[0, np.cumsum(left)][found.ends].astype(np.int32)
        inserted = found.letters[left] == LETTERS.index("I")
        place = pa.array(found.places[left].astype(np.int32), mask=inserted)
        edits = pa.StructArray.from_arrays([place, names.take(pa.array(found.turns[left]))], ["place", "role"])
        audits = pa.array([text[a:b] for a, b in zip(found.ends, found.ends[1:])], pa.string())
        yield pa.record_batch([batch.column("conv_id"), pa.array(found.costs), audits, pa.ListArray.from_arrays(ends, edits)], ["conv_id", "cost", "audit", "edits"])


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> RepairedConversations:
    """Reports the structural faults of conversations and repairs them, from the columns conv_id, turn, role and text.

    A repaired conversation is empty, or an optional system turn followed by pairs of a user and an assistant turn. Keeping
    a turn costs nothing, giving it another role (user or assistant) 1, deleting it 2, inserting an empty turn 5. Turns that
    are blank, or repeat the role and text of an earlier one, have to be deleted; truncated ones, whose text doesn't end in
    a full stop, exclamation or question mark, cost 5 more unless they are. The cheapest edits are taken.

    The report has for each conversation `gaps` (missing turn numbers), the numbers of `blank`, `duplicate` and `truncated`
    turns (each turn has the first of these faults only), `illegal` (neighbours whose roles may not follow each other),
    `cost`, and `audit`: the first letters of the edits (Keep, Rename, Delete, Insert) in order, of equally cheap ones the
    first in the alphabet. `turns` has conv_id, `place`, role and text of every turn that is left.

    Turns are in order of `turn`, nulls first, ties by role and text. Null roles and texts are empty; roles count by their
    first letter (s, u, a; any other has to be changed). `conversations` (conv_id) adds those without turns to the report,
    with zeros and an empty audit. Rows without a conv_id are left out, other columns ignored; no rows give no rows.
    """
    judged = written(_judged(turns), "judged_turns")
    number = lambda condition: F.count(F.when(condition, 1))
    found = judged.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - number(F.col("new_turn")), F.lit(0)).alias("gaps"),
        *(number(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")),
        number(F.col("illegal")).alias("illegal"),
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("place", "symbol"))), lambda s: s["symbol"]), "").alias("symbols"),
    )
    edits = written(found.select("conv_id", "symbols").mapInArrow(_chosen, _EDITS), "conversation_edits")
    report = found.drop("symbols").join(edits.drop("edits"), "conv_id")
    if conversations is not None:
        all_of_them = conversations.select(F.col("conv_id").cast("long")).where("conv_id is not null").distinct()
        report = all_of_them.join(report, "conv_id", "left").fillna(0).fillna("", ["audit"])
    changes = edits.select("conv_id", F.posexplode("edits").alias("new_place", "edit")).select("conv_id", "new_place", "edit.place", F.col("edit.role").alias("new_role"))
    repaired = changes.join(judged.select("conv_id", "place", "role", "text"), ["conv_id", "place"], "left")
    left = repaired.select("conv_id", F.col("new_place").alias("place"), F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return RepairedConversations(report, left)
