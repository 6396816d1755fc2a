"""Chat records of different layouts as one training format, in DataFrame functions only.

The fingerprint of a record is the hash of the paths of its fields that hold something, of those that layouts use. A
path goes into a list of turns: `messages.content` holds something if it does in any turn. The fingerprint selects the
mapping that turns the record into a list of turns (role and text), so a table may mix layouts and have other fields.
A list of turns is a whole conversation: fields beside it do not count.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TURNS = "array<struct<role: string, text: string>>"
START, TEXT, END = "<s>", "[INST]", "[/INST]</s>"
#: What follows the first character of a control string: those above, and their counterparts.
_TAIL = r"(?=/?(?:s>|INST\]))"


@dataclass(frozen=True)
class Layout:
    """The fields that a record of this layout fills, and how its turns are read from a column of it."""

    fields: tuple[str, ...]
    turns: Callable[[Column], Column]


def _turn(role: str | Column, text: Column) -> Column:
    return F.struct((F.lit(role) if isinstance(role, str) else role).alias("role"), text.alias("text"))


#: Fields with a list of turns: where each turn has its role and where it may have its text, and roles by another name.
LISTS = {"messages": ("role", ("content", "text"), {}), "conversations": ("from", ("value",), {"human": "user", "gpt": "assistant"})}
#: Fields that ask, that add to what is asked, and that answer, in records with a field for each turn.
ASKS, ADDS, ANSWERS = ("prompt", "instruction"), ("input", "context"), ("response", "completion", "output")


def _single(ask: str, add: tuple[str, ...], answer: str) -> Layout:
    """One question and its answer; what is added follows the question after an empty line, unless it is empty."""

    def turns(r: Column) -> Column:
        asked = F.concat_ws("\n\n", r[ask], *(F.nullif(r[a], F.lit("")) for a in add))
        return F.array(_turn("user", asked), _turn("assistant", r[answer]))

    return Layout((ask, *add, answer), turns)


LAYOUTS = tuple(_single(*fields) for fields in product(ASKS, ((), *((a,) for a in ADDS)), ANSWERS))


def _listed(name: str, element: T.StructType) -> list[Layout]:
    """The layouts of a list of turns: one for each choice of fields that hold text; the first that does so in a turn counts."""
    role, texts, roles = LISTS[name]
    held = [t for t in texts if t in element.names]

    def layout(chosen: tuple[str, ...]) -> Layout:
        def turn(m: Column) -> Column:
            named = m[role]
            for other, usual in roles.items():
                named = F.when(m[role] == other, F.lit(usual)).otherwise(named)
            return _turn(named, F.coalesce(*(m[t] for t in chosen), F.lit(None).cast("string")))

        return Layout((f"{name}.{role}", *(f"{name}.{t}" for t in chosen)), lambda r: F.transform(r[name], turn))

    return [layout(chosen) for n in range(len(held) + 1) for chosen in combinations(held, n)]


def _lists(kind: T.StructType) -> dict[str, T.StructType]:
    """The lists of turns that a type has, with the type of a turn."""
    elements = {name: getattr(kind[name].dataType, "elementType", None) for name in LISTS if name in kind.names}
    return {name: x for name, x in elements.items() if isinstance(x, T.StructType) and LISTS[name][0] in x.names}


def _holds(turns: Column, field: str) -> Column:
    return F.exists(turns, lambda m: m[field].isNotNull())


def filled_paths(kind: T.StructType, record: Column) -> Column:
    """The sorted paths that a record fills and layouts use, comma-joined: those of its first list that has turns, else its fields."""
    found = []
    for name, element in _lists(kind).items():
        role, texts, _ = LISTS[name]
        paths = [
            F.lit(f"{name}.{f}") if f == role else F.when(_holds(record[name], f), F.lit(f"{name}.{f}"))
            for f in sorted({role, *texts}.intersection(element.names))
        ]
        found.append(F.when(F.size(record[name]) > 0, F.concat_ws(",", *paths)))
    used = sorted({*ASKS, *ADDS, *ANSWERS}.intersection(kind.names))
    return F.coalesce(*found, F.concat_ws(",", F.array(*(F.when(record[f].isNotNull(), F.lit(f)) for f in used)).cast("array<string>")))


def canonical_turns(records: DataFrame, record_col: str = "record") -> DataFrame:
    """Adds `turns` (role and text in order) to records; null for a record without a known layout."""
    kind, record = records.schema[record_col].dataType, F.col(record_col)
    known = [x for x in LAYOUTS if set(kind.names).issuperset(x.fields)]
    known += [x for name, element in _lists(kind).items() for x in _listed(name, element)]
    mark, turns = F.xxhash64(filled_paths(kind, record)), F.lit(None).cast(TURNS)
    for layout in known:
        turns = F.when(mark == F.xxhash64(F.lit(",".join(sorted(layout.fields)))), layout.turns(record).cast(TURNS)).otherwise(turns)
    return records.withColumn("turns", turns)


def unknown_layouts(records: DataFrame, record_col: str = "record") -> DataFrame:
    """What `canonical_turns` has no mapping for: `paths` (comma-joined, see `filled_paths`) and `records`, their number."""
    paths = filled_paths(records.schema[record_col].dataType, F.col(record_col)).alias("paths")
    return canonical_turns(records, record_col).where("turns is null").groupBy(paths).agg(F.count("*").alias("records"))


def escape(text: Column) -> Column:
    """Puts one more backslash after the first character of every control string, so that none is left."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _TAIL, r"$1\\$2")


def unescape(text: Column) -> Column:
    """The inverse of `escape`."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _TAIL, r"$1$2")


def format_turns(turns: Column, learn: str = "assistant") -> Column:
    """A struct of `formatted`, all turns as one string, and `loss`, the part of each turn that a model learns from.

    `loss` has a start (from 0) and length for each turn, in characters from the turn's own beginning; the length is 0
    for turns of other roles than `learn`. Null roles and texts are empty; null or no turns give an empty string.
    """

    def written(t: Column) -> Column:
        role, text = (escape(F.coalesce(t[c], F.lit(""))) for c in ("role", "text"))
        return F.struct(F.concat(F.lit(START), role, F.lit(TEXT)).alias("head"), text.alias("text"), F.coalesce(t["role"] == learn, F.lit(False)).alias("learn"))

    pieces = F.transform(F.coalesce(turns, F.array().cast(TURNS)), written)
    whole = F.array_join(F.transform(pieces, lambda p: F.concat(p["head"], p["text"], F.lit(END))), "")
    loss = F.transform(pieces, lambda p: F.struct(F.length(p["head"]).alias("start"), F.when(p["learn"], F.length(p["text"])).otherwise(0).alias("length")))
    return F.struct(whole.alias("formatted"), loss.alias("loss"))


def _cut(formatted: Column) -> Column:
    return F.filter(F.split(formatted, r"(?<=\[/INST\]</s>)"), lambda piece: piece != "")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted string, as they were before."""

    def turn(piece: Column) -> Column:
        role = F.substring_index(piece, TEXT, 1)
        text = F.substring(piece, F.length(role) + len(TEXT) + 1, F.length(piece) - F.length(role) - len(TEXT) - len(END))
        return F.struct(unescape(F.substring(role, F.lit(len(START) + 1), F.length(role))).alias("role"), unescape(text).alias("text"))

    return F.transform(_cut(formatted), turn)


def read_loss(formatted: Column, loss: Column) -> Column:
    """The texts under the loss mask, one for each turn that has one, unescaped."""
    parts = F.zip_with(_cut(formatted), loss, lambda piece, part: F.when(part["length"] > 0, unescape(F.substring(piece, part["start"] + 1, part["length"]))))
    return F.array_compact(parts)


def conversations(rows: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Records of the layout `messages` from a table with a row per turn: `conv_id` and `record`.

    Turns are in order of `turn_col`, nulls first, ties by role and text; repeated rows are turns of their own.
    """
    turn = F.struct(F.col(turn_col).alias("turn"), F.coalesce(F.col(role_col), F.lit("")).alias("role"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    turns = F.transform(F.sort_array(F.collect_list(turn)), lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    return rows.groupBy(F.col(id_col).alias("conv_id")).agg(F.struct(turns.alias("messages")).alias("record"))


def format_conversations(records: DataFrame, record_col: str = "record") -> DataFrame:
    """Adds `formatted` and `loss` (see `format_turns`) to records of any known layout.

    Records of other layouts give an empty string; `unknown_layouts` counts them.
    """
    made = canonical_turns(records, record_col).withColumn("made", format_turns(F.col("turns")))
    return made.select(*(F.col(c) for c in records.columns), "made.formatted", "made.loss")
