"""The trie of the turns that conversations begin with, built by ROLLUP over columns of turn ids.

Every conversation becomes one row per block of COLUMNS turns: the node that its earlier turns lead to, then a column of
ids for each place in the block. ROLLUP over those columns groups all prefixes of all conversations at once, and
grouping_id tells how long each is. Long conversations go on in further rows, keyed by the node of the block before, so
their length sets the number of rows, not of columns or jobs.

A turn's id is a 128-bit hash of its place, role and text, and a node's id the exclusive or of the ids on its path. So a
node's own turn and its parent can be told from the grouped columns alone.

A conversation is the smallest member of a node from some depth on; below, it shares its path with a smaller one. From
that depth and sums over members, a second ROLLUP finds the totals of whole subtrees, without walking the tree.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesdeck.llm.tables import written

COLUMNS = 8
WORD = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class PrefixTrie:
    """`nodes`: a row per distinct prefix; `ends`: the `node` at which each conversation (`conv_id`) ends."""

    nodes: DataFrame
    ends: DataFrame


def _xor(*ids: Column) -> Column:
    """The exclusive or of ids (structs of two 64-bit halves); nulls count as zero."""
    half = lambda name: reduce(lambda x, y: x.bitwiseXOR(y), (F.coalesce(i[name], F.lit(0)) for i in ids))
    return F.struct(half("a").alias("a"), half("b").alias("b"))


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """A row per conversation and block of turns; a conversation without turns has one row of nulls."""
    rows = turns.select(
        F.col("conv_id").cast("long"), F.lit(1).alias("is_turn"), "turn", *(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text"))
    ).where("conv_id is not null")
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long"), F.lit(0).alias("is_turn")).where("conv_id is not null"), allowMissingColumns=True)
    ordered = Window.partitionBy("conv_id").orderBy("is_turn", F.asc_nulls_first("turn"), "role", "text")
    earlier, whole = ordered.rowsBetween(Window.unboundedPreceding, -1), ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    digest = F.md5(F.concat(F.md5("role"), "text"))
    placed = rows.withColumns({"place": F.sum("is_turn").over(ordered), "length": F.sum("is_turn").over(whole), "digest": digest, "words": F.regexp_count("text", F.lit(WORD)).cast("long")})
    placed = placed.withColumns({"a": F.when(F.col("is_turn") == 1, F.xxhash64("place", "digest")), "b": F.when(F.col("is_turn") == 1, F.xxhash64("digest", "place"))})
    placed = placed.withColumns({f"{c}_before": F.coalesce(f(c).over(earlier), F.lit(0)) for c, f in (("a", F.bit_xor), ("b", F.bit_xor), ("words", F.sum))})
    step = F.struct("place", F.struct("a", "b").alias("id"), F.struct(F.col("a_before").alias("a"), F.col("b_before").alias("b")).alias("before"), "words_before", "words")
    block = F.floor(F.greatest(F.col("place") - 1, F.lit(0)) / COLUMNS).cast("int")
    grouped = placed.groupBy("conv_id", block.alias("block"), "length").agg(F.sort_array(F.collect_list(F.when(F.col("is_turn") == 1, step))).alias("steps"))
    zero = F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))
    return grouped.select(
        "conv_id",
        "block",
        "length",
        F.coalesce(F.get("steps", F.lit(0))["before"], zero).alias("before"),
        *(F.get("steps", F.lit(i))["id"].alias(f"t{i}") for i in range(COLUMNS)),
        F.transform("steps", lambda s: s["words_before"]).alias("words_before"),
        F.aggregate("steps", F.lit(0).cast("long"), lambda _, s: s["words_before"] + s["words"]).alias("words_after"),
    )


def _prefixes(paths: DataFrame, measures: str) -> DataFrame:
    """The measures of every distinct prefix, with its `node`, its `parent` and its `depth`."""
    places = [f"t{i}" for i in range(COLUMNS)]
    names = ", ".join(places)
    rolled = paths.sparkSession.sql(
        f"SELECT block, before, {names}, {COLUMNS} - bit_count(grouping_id()) AS level, {measures} FROM {{paths}} GROUP BY block, before, ROLLUP ({names})",
        paths=paths,
    )
    last = F.get(F.array(*places), F.col("level") - 1)
    # A level beyond a conversation's end repeats its last prefix, and level 0 of a later block the node before it.
    found = rolled.where(last.isNotNull() | (F.col("block") + F.col("level") == 0))
    node = _xor(F.col("before"), *map(F.col, places))
    return found.withColumns({"node": node, "parent": F.when(last.isNotNull(), _xor(node, last)), "depth": (F.col("block") * COLUMNS + F.col("level")).cast("long")}).drop("before", *places)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> PrefixTrie:
    """The trie of all prefixes of conversations, from the columns conv_id, turn, role and text.

    Two prefixes are one node if all their turns have the same role and text. Nodes have the columns `node` (an id that
    depends only on the turns), `conv_id` (the smallest member: a conversation that begins with this prefix), `depth` (its
    turns), `parent_conv_id` (the smallest member of the parent), `n_convs` (members), `n_children`, `n_leaves` (childless
    nodes in the subtree, the node itself included) and `saved_tokens`: how many words need no second encoding if each
    node's last turn in the subtree is encoded once for all members. The turns of a node are the first `depth` ones of conversation `conv_id`.

    Turns are in order of `turn`, nulls first, ties by role and text; null roles and texts are empty. Repeated rows are
    turns of their own. `conversations` (conv_id) adds those without turns, which are members of the root alone. Rows
    without a conv_id are left out, and other columns ignored. Without any conversation there are no nodes.
    """
    paths = written(_paths(turns, conversations), "prefix_paths")
    smallest = _prefixes(paths, "min(conv_id) AS conv_id, max(length) AS longest")
    own = smallest.groupBy("conv_id").agg(F.min("depth").alias("own_from"), F.max((F.col("longest") == F.col("depth")).cast("long")).alias("leaf"))
    in_block = F.get("words_before", F.col("own_from").cast("int") - 1 - F.col("block") * COLUMNS)
    conversation = Window.partitionBy("conv_id")
    # Words before the first turn that no smaller conversation shares; all words of a copy.
    shared = F.when(F.col("own_from") == 0, 0).otherwise(F.coalesce(F.max(in_block).over(conversation), F.max("words_after").over(conversation)))
    members = written(paths.join(own, "conv_id", "left").withColumns({"shared": shared.cast("long"), "leaf": F.coalesce("leaf", F.lit(0))}), "prefix_members")

    nodes = _prefixes(members, "min(conv_id) AS conv_id, count(*) AS n_convs, sum(shared) AS shared_by_all, sum(leaf) AS n_leaves")
    nodes = nodes.join(members.select("conv_id", "block", "length", "own_from", "shared", "words_before"), ["conv_id", "block"])
    before = F.coalesce(F.get("words_before", F.col("level") - 1), F.lit(0))
    saved = F.col("shared_by_all") - F.col("shared") - (F.col("n_convs") - 1) * before
    branches = (F.col("depth") == F.col("own_from")) & (F.col("depth") > 0)
    nodes = written(nodes.select("node", "conv_id", "depth", F.when(branches, F.col("parent")).alias("parent"), "n_convs", "n_leaves", saved.alias("saved_tokens"), "length"), "prefix_nodes")

    # Only where a conversation leaves those before it is the parent another one's node.
    left = nodes.where("parent is not null").select("conv_id", "depth", F.col("parent").alias("node"))
    left = left.join(nodes.select("node", F.col("conv_id").alias("parent_conv_id")), "node").drop("node")
    joined = left.groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(F.count("*").alias("joined"))
    nodes = nodes.join(left, ["conv_id", "depth"], "left").join(joined, ["conv_id", "depth"], "left")
    nodes = nodes.select(
        "node",
        "conv_id",
        "depth",
        F.coalesce("parent_conv_id", F.when(F.col("depth") > 0, F.col("conv_id"))).alias("parent_conv_id"),
        "n_convs",
        (F.coalesce("joined", F.lit(0)) + (F.col("length") > F.col("depth")).cast("long")).alias("n_children"),
        "n_leaves",
        "saved_tokens",
    )
    last = F.floor(F.greatest(F.col("length") - 1, F.lit(0)) / COLUMNS) == F.col("block")
    return PrefixTrie(nodes, paths.where(last).select("conv_id", _xor(F.col("before"), *(F.col(f"t{i}") for i in range(COLUMNS))).alias("node")))
