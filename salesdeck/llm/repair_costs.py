"""The cheapest repair of many sequences of turns at once, by tables of whole blocks (the method of the Four Russians).

A well-formed conversation is an optional system turn, then user and assistant turns in alternation; or nothing. What is
left of a conversation can cost different amounts, depending on which turn has to come next. Less their least one, these
costs form only a few dozen different vectors. So the tables hold, for every vector and every block of BLOCK symbols, the
vector before the block and how much the least cost grows: a lookup handles a whole block, from the end to the start. To
trace the edits, blocks are expanded backward into single symbols, and the edits chosen forward; of equally cheap ones
the one with the first letter wins, so that ties never depend on how the work was split.
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import numpy as np

BLOCK = 4
#: Turns to keep by the initial of their role (o: another one), the same but cut off, and turns that have to go.
SYMBOLS = "suaoSUAOx"
KEEP, RENAME, DELETE, INSERT, CUT_OFF = 0, 1, 2, 5, 5
LETTERS = "DIKR"
#: Which turn has come last: none, system, user, assistant. The next one needed after each, by its place here.
START, SYSTEM, USER, ASSISTANT = range(4)
NEEDED = (USER, USER, ASSISTANT, USER)
_PAD = len(SYMBOLS)


class Repairs(NamedTuple):
    """Costs, and the edits of all sequences one after the other: `ends` has where each one's begin, and where the last end."""

    costs: np.ndarray
    ends: np.ndarray
    letters: np.ndarray
    places: np.ndarray
    turns: np.ndarray


def _choices(rest: tuple[int, ...], symbol: int, last: int) -> list[tuple[int, str, int]]:
    """Cost, letter and next state of the edits of one turn (insertions aside); rest: costs of what follows, by state."""
    found = [(DELETE + rest[last], "D", last)]
    if symbol < 8:
        role, cut = symbol % 4, CUT_OFF * (symbol >= 4)
        kept = SYSTEM if role == 0 and last == START else role + 1 if role in (1, 2) and NEEDED[last] == role + 1 else None
        if kept is not None:
            found.append((KEEP + cut + rest[kept], "K", kept))
        found.append((RENAME + cut + rest[NEEDED[last]], "R", NEEDED[last]))
    return found


def _with_insertions(costs: list[int]) -> tuple[int, ...]:
    for _ in range(3):
        costs = [min(c, INSERT + costs[NEEDED[q]]) for q, c in enumerate(costs)]
    return tuple(costs)


class Tables(NamedTuple):
    vectors: np.ndarray
    before: np.ndarray
    growth: np.ndarray
    letter: np.ndarray
    state: np.ndarray
    block_before: np.ndarray
    block_growth: np.ndarray


@lru_cache(1)
def tables() -> Tables:
    """Transitions of cost vectors by single symbols and by blocks. Vector 0 holds the costs at the end of a sequence."""
    infinite = 99
    vectors = [_with_insertions([0, infinite, infinite, 0])]
    number, before, growth, letter, state = {vectors[0]: 0}, [], [], [], []
    for rest in vectors:  # grows while it is read
        row = []
        for symbol in range(len(SYMBOLS)):
            edits = [_choices(rest, symbol, last) for last in range(4)]
            costs = _with_insertions([min(e)[0] for e in edits])
            for last in range(4):
                edits[last].append((INSERT + costs[NEEDED[last]], "I", NEEDED[last]))
            chosen = [min((e for e in edits[last] if e[0] == costs[last]), key=lambda e: e[1]) for last in range(4)]
            least = min(costs)
            vector = tuple(c - least for c in costs)
            if vector not in number:
                number[vector] = len(vectors)
                vectors.append(vector)
            row.append((number[vector], least, [LETTERS.index(e[1]) for e in chosen], [e[2] for e in chosen]))
        row.append((number[rest], 0, [0] * 4, [0] * 4))
        for table, values in zip((before, growth, letter, state), zip(*row)):
            table.append(values)
    before, growth = np.array(before), np.array(growth)
    n = len(vectors)
    block_before, block_growth = np.arange(n)[:, None], np.zeros((n, 1), np.int64)
    for _ in range(BLOCK):  # one more symbol in front of the blocks so far
        block_growth = (block_growth[:, None, :] + growth[block_before].transpose(0, 2, 1)).reshape(n, -1)
        block_before = before[block_before].transpose(0, 2, 1).reshape(n, -1)
    return Tables(np.array(vectors), before, growth, np.array(letter), np.array(state), block_before, block_growth)


def cheapest_repairs(sequences: list[str]) -> Repairs:
    """The cheapest edits of each sequence of SYMBOLS that make it well formed.

    For each edit: its letter, the place of the turn it is about (from 0; an insertion comes before that turn), and the
    role that a renamed or inserted turn gets (a state; START for others).
    """
    t = tables()
    sizes = np.fromiter(map(len, sequences), np.int64, len(sequences))
    blocks = -(-sizes // BLOCK)
    first = np.cumsum(blocks) - blocks
    code = np.full(256, _PAD)
    code[list(SYMBOLS.encode())] = np.arange(len(SYMBOLS))
    symbols = np.full((int(blocks.sum()), BLOCK), _PAD)
    row = np.repeat(np.arange(len(sizes)), sizes)
    at = first[row] * BLOCK + np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    symbols.reshape(-1)[at] = code[np.frombuffer("".join(sequences).encode(), np.uint8)]
    whole = symbols @ (_PAD + 1) ** np.arange(BLOCK)[::-1]

    vector, costs = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    after = np.zeros((len(symbols), BLOCK), np.int64)
    active = np.flatnonzero(blocks)
    for k in range(1, int(blocks.max(initial=0)) + 1):
        active = active[blocks[active] >= k]
        block = first[active] + blocks[active] - k
        after[block, -1] = vector[active]
        costs[active] += t.block_growth[vector[active], whole[block]]
        vector[active] = t.block_before[vector[active], whole[block]]
    costs += t.vectors[vector, START]
    for k in range(BLOCK - 1, 0, -1):
        after[:, k - 1] = t.before[after[:, k], symbols[:, k]]

    after, symbols = after.reshape(-1), symbols.reshape(-1)
    place, last, steps = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64), []
    active = np.flatnonzero((sizes > 0))
    while len(active):
        ended = place[active] == sizes[active]
        spot = np.where(ended, 0, first[active] * BLOCK + place[active])
        key = after[spot], symbols[spot], last[active]
        # At the end, what is missing for a whole pair of turns is inserted.
        letter = np.where(ended, LETTERS.index("I"), t.letter[key])
        last[active] = np.where(ended, np.array(NEEDED)[last[active]], t.state[key])
        new = np.isin(letter, [LETTERS.index("I"), LETTERS.index("R")])
        steps.append((active, letter, place[active], np.where(new, last[active], START)))
        place[active] += letter != LETTERS.index("I")
        active = active[(place[active] < sizes[active]) | np.isin(last[active], [SYSTEM, USER])]
    if not steps:
        empty = np.empty(0, np.int64)
        return Repairs(costs, np.zeros(len(sizes) + 1, np.int64), empty, empty, empty)
    row, letter, place, turn = (np.concatenate(x) for x in zip(*steps))
    order = np.argsort(row, kind="stable")
    return Repairs(costs, np.searchsorted(row[order], np.arange(len(sizes) + 1)), letter[order], place[order], turn[order])
