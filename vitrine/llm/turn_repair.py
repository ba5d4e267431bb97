"""Repairs the structure of conversations by the cheapest edits of their turns.

A sound conversation is empty, or an optional system turn and then pairs of a
user and an assistant turn.  Turns can be kept, deleted, given the role that
fits, and inserted without text; what each costs is in ``COSTS``.  Blank and
repeated turns must go, and a truncated one costs more if it stays.

Iterative-deepening A* finds the edits: a depth-first search in the order of the
edits' letters, under a cost bound that rises until a way through is found.  What
the remaining turns cost at least cuts it short, and states that failed with as
much cost left are not entered again.  The first way found is the answer, so ties
go to the least letters.  Long conversations are searched in blocks from the last
one back, each from every state it may begin in, so the work grows with their
length only.

Turns are ordered by number (null first), role and text.  Null roles and texts
are empty.  Repeated rows are turns of their own.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Costs of the edits: delete, insert, keep and give another role; and of keeping a truncated turn.
COSTS = {"D": 2, "I": 5, "K": 0, "R": 1}
TRUNCATED = 5
#: Turns that are searched at once.
BLOCK = 32
#: By the state that a conversation is in (begun, after the system, a user or an
#: assistant turn): the state that each role leads to, and the inserts that end it.
NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
WANTED = "uuau"
ENDING = ("", "II", "I", "")
ROLES = {"u": "user", "a": "assistant"}
STEPS = pa.schema([("conv_id", pa.int64()), ("edit", pa.string()), ("fault", pa.string()), ("turn", pa.int64()),
                   ("was", pa.string()), ("role", pa.string()), ("text", pa.string())])
REPORT = pa.schema([(n, pa.string() if n in ("audit", "repaired_sha256") else pa.int64()) for n in (
    "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256")])


def _moves(code: str, state: int) -> Iterator[tuple[str, int, int, int]]:
    """The edits possible before or with a turn: letter, cost, turns consumed and next state.

    A turn's code is its role's initial, in capitals if it is truncated, or ``-`` if it has to go."""
    fitting = NEXT[state][WANTED[state]]
    yield "D", COSTS["D"], 1, state
    yield "I", COSTS["I"], 0, fitting
    if code != "-":
        more = TRUNCATED if code.isupper() else 0
        if code.lower() in NEXT[state]:
            yield "K", COSTS["K"] + more, 1, NEXT[state][code.lower()]
        yield "R", COSTS["R"] + more, 1, fitting


@lru_cache(1 << 14)
def _search(codes: str, start: int, after: tuple[int, ...]) -> tuple[int, str, int]:
    """Cost, letters and last state of the cheapest way through a block, with
    what the rest of the conversation costs after each state."""
    least = [min(after)]
    for code in reversed(codes):
        least.append(least[-1] + (COSTS["D"] if code == "-" or code.isupper() else 0))
    least.reverse()
    failed: dict[tuple[int, int], int] = {}

    def walk(turn: int, state: int, left: int) -> tuple[str, int] | None:
        if turn == len(codes):
            return ("", state) if after[state] <= left else None
        if left < least[turn] or left <= failed.get((turn, state), -1):
            return None
        for letter, cost, consumed, following in _moves(codes[turn], state):
            if cost <= left and (found := walk(turn + consumed, following, left - cost)):
                return letter + found[0], found[1]
        failed[turn, state] = left
        return None

    bound = least[0]
    while not (found := walk(0, start, bound)):
        bound += 1
    return bound, *found


def cheapest_edits(codes: str) -> str:
    """The letters of the cheapest edits of a conversation; see ``_moves`` for the codes of its turns."""
    after, ways = tuple(COSTS["I"] * len(x) for x in ENDING), []
    for start in reversed(range(0, len(codes), BLOCK)):
        way = [_search(codes[start:start + BLOCK], state, after) for state in (range(len(NEXT)) if start else (0,))]
        after = tuple(cost - min(way)[0] for cost, _, _ in way)
        ways.append(way)
    state, letters = 0, []
    for way in reversed(ways):
        _, found, state = way[state]
        letters.append(found)
    return "".join(letters) + ENDING[state]


def _judged(turns: DataFrame) -> DataFrame:
    """The turns with their place in the conversation, first fault and code."""
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text")).repartition("conv_id")
    order = [F.col("turn").asc_nulls_first(), "role", "text"]
    same = Window.partitionBy("conv_id", "role", "text").orderBy(order[0])
    rows = rows.withColumn("again", F.row_number().over(same) > 1)
    rows = rows.withColumn("place", F.row_number().over(Window.partitionBy("conv_id").orderBy(*order, "again")))
    ending = F.right(F.rtrim("text", F.lit(" \t\n\x0b\x0c\r")), F.lit(1))
    fault = F.when(ending == "", "blank").when(F.col("again"), "duplicate").when(~ending.isin(".", "!", "?"), "truncated")
    role = F.when(F.left("role", F.lit(1)).isin("s", "u", "a"), F.left("role", F.lit(1))).otherwise("o")
    code = F.when(F.col("fault") == "truncated", F.upper(role)).when(F.col("fault").isNull(), role).otherwise("-")
    return rows.withColumn("fault", fault).withColumn("code", code)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Batches of at most 1,000 rows, and of about 1,000,000 characters."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[-1])
        if len(held) == 1000 or size > 1_000_000:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, x, strict=True)) for x in held], schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, x, strict=True)) for x in held], schema)


def repair_steps(turns: DataFrame) -> DataFrame:
    """The edits of conversations (conv_id, turn, role, text), one row each and
    those of a conversation together and in order: the letter of the ``edit``,
    the turn's first ``fault``, its number, the role it had (``was``), the role
    it has now, and its text.  Deleted turns have no role, inserted ones had none.

    A task reads the codes of a conversation first and then its texts, so that
    it holds one letter per turn and no text."""
    passes = F.array(F.struct(F.lit(False).alias("full"), F.lit(None).cast("string").alias("text")), F.struct(F.lit(True).alias("full"), F.col("text").alias("text")))
    rows = _judged(turns).select("conv_id", "turn", "role", "place", "fault", "code", F.inline(passes)).sortWithinPartitions("conv_id", "full", "place")

    def steps(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conv, rows in groupby(_rows(batches), lambda row: row["conv_id"]):
            halves = groupby(rows, lambda row: row["full"])
            codes = "".join(row["code"] for row in next(halves)[1])
            full, state = next(halves)[1], 0
            for edit in cheapest_edits(codes):
                row = {"fault": None, "turn": None, "role": None, "text": ""} if edit == "I" else next(full)
                role = row["role"] if edit == "K" else ROLES[WANTED[state]] if edit != "D" else None
                state = NEXT[state][role[0]] if role else state
                yield conv, edit, row["fault"], row["turn"], row["role"], role, row["text"]

    return rows.mapInArrow(lambda batches: _batches(steps(batches), STEPS),
                           "conv_id long, edit string, fault string, turn long, was string, role string, text string")


def repair_reports(turns: DataFrame) -> DataFrame:
    """Per conversation: missing turn numbers, turns by their first fault,
    neighbours whose roles don't follow each other, the repair's cost and
    letters, and the digest of the repaired turns, a line of role and text each."""
    def reports(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conv, steps in groupby(_rows(batches), lambda row: row["conv_id"]):
            count, letters, digest = Counter(), [], hashlib.sha256()
            first = last = before = None
            for row in steps:
                letters.append(row["edit"])
                count["cost"] += COSTS[row["edit"]] + TRUNCATED * (row["fault"] == "truncated" and row["edit"] != "D")
                if row["edit"] != "I":
                    count[row["fault"]] += 1
                    count["illegal"] += before is not None and before + row["was"][:1] not in ("su", "ua", "au")
                    before = row["was"][:1]
                    if row["turn"] is not None and row["turn"] != last:
                        first, last = row["turn"] if first is None else first, row["turn"]
                        count["numbers"] += 1
                if row["role"]:
                    digest.update(f"{chr(10) if count['kept'] else ''}{row['role']}:{row['text']}".encode())
                    count["kept"] += 1
            gaps = 0 if first is None else last - first + 1 - count["numbers"]
            yield (conv, gaps, *(count[x] for x in ("blank", "duplicate", "truncated", "illegal", "cost")), "".join(letters), digest.hexdigest())

    # The steps of a conversation stay together and in order, as nothing shuffles them here.
    return repair_steps(turns).mapInArrow(lambda batches: _batches(reports(batches), REPORT),
                                          "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
                                          "audit string, repaired_sha256 string")
