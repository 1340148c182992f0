"""Finds faults in chat conversations and repairs them with the cheapest edits.

A sound conversation has an optional system turn, then user and assistant turns in alternation,
ending with the assistant; a conversation without any turn is sound, too. The cheapest repair is
a lightest derivation. An item says that the first rows of a conversation are repaired and which
role came last. Deductions combine it with an edit of the next row, or insert a turn. Their costs
never fall, so items leave the agenda in the order of their cost, each of them final, and the
first complete repair is the best one.

A stretch of rows behaves like a single row: for every role before it and every role after it, there
is one lightest derivation. So a long conversation is cut into stretches that are solved in
separate tasks, and their derivations are combined in the same way.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tidewell.session import stored

KEEP, REROLE, DELETE, INSERT, UNFINISHED = 0, 1, 2, 5, 5  # costs
STRETCH_BITS = 10
_SPACES = " \t\n\x0b\x0c\r"

# What came last: nothing yet, a system, a user or an assistant turn; and what may follow.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
_NEXT = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
_INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
_LEGAL = {"su", "ua", "au"}

Moves = dict[int, list[tuple[int, int, str]]]  # last role before: (last role after, cost, edits)


@lru_cache(maxsize=None)
def row_moves(initial: str, fault: str) -> Moves:
    """Derivations of one row; ``fault`` is ``d`` if it must go, ``t`` if it is cut off, else ``-``."""
    moves: Moves = {last: [(last, DELETE, "D")] for last in _NEXT}
    if fault != "d":
        extra = UNFINISHED if fault == "t" else 0
        for last, follower in _NEXT.items():
            moves[last].append((follower, REROLE + extra, "R"))
            role = _INITIALS.get(initial)
            if role == follower or (role == SYSTEM and last == NOTHING):
                moves[last].append((role, KEEP + extra, "K"))
    return moves


def lightest(stretches: list[Moves], start: int, sound: bool = False) -> list[tuple[int, int, str]]:
    """Lightest derivations over all stretches, as ``(last role, cost, edits)``; ties go to the smallest edits.

    With ``sound``, only the best one that leaves a sound conversation. An edit without cost always
    takes a row further, so the agenda's order (cost, rows done, edits) never goes backwards.
    """
    agenda = [(0, 0, "", start)]
    final: set[tuple[int, int]] = set()
    found = []
    while agenda:
        cost, done, edits, last = heapq.heappop(agenda)
        if (done, last) in final:
            continue
        final.add((done, last))
        if done == len(stretches):
            if not sound or last in (NOTHING, ASSISTANT):
                found.append((last, cost, edits))
                if sound or len(found) == len(_NEXT):
                    break
        else:
            for after, more, own in stretches[done][last]:
                if (done + 1, after) not in final:
                    heapq.heappush(agenda, (cost + more, done + 1, edits + own, after))
        heapq.heappush(agenda, (cost + INSERT, done, edits + "I", _NEXT[last]))
    return found


def _illegal(initials: str) -> int:
    return sum(initials[i:i + 2] not in _LEGAL for i in range(len(initials) - 1))


@lru_cache(maxsize=1 << 12)
def _solved(initials: str, faults: str) -> dict:
    rows = [row_moves(i, f) for i, f in zip(initials, faults)]
    return {"first": initials[0], "last": initials[-1], "illegal": _illegal(initials),
            "moves": [{"before": start, "after": after, "cost": cost, "edits": edits}
                      for start in _NEXT for after, cost, edits in lightest(rows, start)]}


_STRETCH = pa.struct([("first", pa.string()), ("last", pa.string()), ("illegal", pa.int64()), ("moves", pa.list_(pa.struct(
    [("before", pa.int32()), ("after", pa.int32()), ("cost", pa.int64()), ("edits", pa.string())])))])


@F.arrow_udf(from_arrow_type(_STRETCH))
def _solve_stretch(initials: pa.Array, faults: pa.Array) -> pa.Array:
    return pa.array([_solved(i, f) for i, f in zip(initials.to_pylist(), faults.to_pylist())], _STRETCH)


def _combined(stretches: list[dict]) -> dict:
    tables: list[Moves] = []
    for s in stretches:
        moves: Moves = {last: [] for last in _NEXT}
        for m in s["solved"]["moves"]:
            moves[m["before"]].append((m["after"], m["cost"], m["edits"]))
        tables.append(moves)
    ((_, cost, edits),) = lightest(tables, NOTHING, sound=True)
    illegal = sum(s["solved"]["illegal"] for s in stretches)
    illegal += sum(_illegal(a["solved"]["last"] + b["solved"]["first"]) for a, b in zip(stretches, stretches[1:]))
    known = [s for s in stretches if s["turns"]]
    gaps = 0
    if known:
        turns = sum(s["turns"] for s in known) - sum(a["highest"] == b["lowest"] for a, b in zip(known, known[1:]))
        gaps = known[-1]["highest"] - known[0]["lowest"] + 1 - turns
    return {"gaps": gaps, "illegal": illegal, "cost": cost, "edits": edits}


_PLAN = pa.struct([("gaps", pa.int64()), ("illegal", pa.int64()), ("cost", pa.int64()), ("edits", pa.string())])


@F.arrow_udf(from_arrow_type(_PLAN))
def _combine(stretches: pa.Array) -> pa.Array:
    return pa.array([_combined(s) for s in stretches.to_pylist()], _PLAN)


def _clean(rows: DataFrame) -> DataFrame:
    """The four columns of a conversation; a null role or text counts as one space."""
    text = F.coalesce("text", F.lit(" "))
    return rows.select("conv_id", F.col("turn").cast("bigint").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"),
                       text.alias("text"), F.substring(text, 1, 32).alias("begin"), F.md5(text).alias("digest"))


_ORDER = ["conv_id", "turn", "role", "begin", "digest"]


def repair_plans(rows: DataFrame) -> DataFrame:
    """Faults and cheapest edits of every conversation in ``rows`` (``conv_id``, ``turn``, ``role``, ``text``).

    Rows are taken by turn, nulls first, and rows of one turn by role and by the beginning of the text.
    A row counts for its first fault: ``blank`` (no visible character), ``duplicate`` (role and text
    as in an earlier row) or ``truncated`` (doesn't end with ``.``, ``!`` or ``?``). ``illegal``
    counts neighbouring roles that may not follow each other, and ``gaps`` the missing turn numbers.

    ``edits`` names one edit per letter: K keeps a row, R gives it the role that is due, D deletes it,
    I inserts an empty turn. Blank and duplicate rows must go, and keeping a truncated one costs extra.
    Rows with a null ``conv_id`` form one conversation. No rows give no plans.
    """
    ends = F.rtrim("text", F.lit(_SPACES))
    initial = F.substring("role", 1, 1)
    narrow = _clean(rows).select(*_ORDER, F.when(initial.isin(*_INITIALS), initial).otherwise("-").alias("initial"),
                                 (ends == "").alias("blank"), (~F.right(ends, F.lit(1)).isin(*".!?")).alias("cut_off"))
    placed = stored(narrow.repartitionByRange(*_ORDER).sortWithinPartitions(*_ORDER)
                    .withColumn("at", F.monotonically_increasing_id()), "turns")
    copied = placed.groupBy("conv_id", "role", "digest").agg(F.min("at").alias("original"), F.count(F.lit(1)).alias("n")).where("n > 1")
    copied = copied.select(F.col("conv_id").alias("c"), F.col("role").alias("r"), F.col("digest").alias("d"), "original")
    same = F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("role") == F.col("r")) & (F.col("digest") == F.col("d"))
    judged = placed.join(copied, same, "left").select(
        "conv_id", "turn", "at", "initial", "blank", (~F.col("blank") & F.coalesce(F.col("at") > F.col("original"), F.lit(False))).alias("duplicate"),
        "cut_off")
    judged = judged.withColumn("truncated", F.col("cut_off") & ~F.col("blank") & ~F.col("duplicate"))
    fault = F.when(F.col("blank") | F.col("duplicate"), "d").when(F.col("truncated"), "t").otherwise("-")
    inside = F.array_sort(F.collect_list(F.struct("at", "initial", fault.alias("fault"))))
    counts = [F.sum(F.col(c).cast("bigint")).alias(c) for c in ("blank", "duplicate", "truncated")]
    stretches = (judged.groupBy("conv_id", F.shiftright("at", STRETCH_BITS).alias("stretch"))
                 .agg(inside.alias("inside"), *counts, F.min("turn").alias("lowest"), F.max("turn").alias("highest"),
                      F.size(F.collect_set("turn")).alias("turns"))
                 .withColumn("solved", _solve_stretch(F.array_join("inside.initial", ""), F.array_join("inside.fault", ""))))
    whole = F.array_sort(F.collect_list(F.struct("stretch", "lowest", "highest", "turns", "solved")))
    return (stretches.groupBy("conv_id").agg(whole.alias("stretches"), *[F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated")])
            .withColumn("plan", _combine("stretches"))
            .select("conv_id", "plan.gaps", "blank", "duplicate", "truncated", "plan.illegal", "plan.cost", "plan.edits"))


def repaired_conversations(rows: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired rows: ``conv_id``, ``turn`` (from 0, without gaps), ``role`` and ``text``.

    ``rows`` must be those that the plans were made for. Each conversation stands in order in one
    partition and is read as a stream, so its length isn't bounded by memory.
    """
    texts = _clean(rows).withColumn("edits", F.lit(None).cast("string"))
    all_rows = plans.select("conv_id", "edits").unionByName(texts, allowMissingColumns=True)
    in_order = all_rows.repartition("conv_id").sortWithinPartitions(
        F.col("conv_id"), F.col("edits").isNull(), *[F.col(c) for c in _ORDER[1:]])
    kind = rows.schema["conv_id"].dataType.simpleString()
    return in_order.select("conv_id", "edits", "role", "text").mapInArrow(_apply_edits, f"conv_id {kind}, turn bigint, role string, text string")


def _apply_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    conv, edits, at, turn, last = None, "", 0, 0, NOTHING
    out: list[tuple] = []

    def put(role: str, text: str) -> None:
        nonlocal turn, last
        out.append((conv, turn, role, text))
        turn, last = turn + 1, _INITIALS[role[0]]

    def due() -> str:
        return "user" if _NEXT[last] == USER else "assistant"

    def insert() -> None:
        nonlocal at
        while edits[at:at + 1] == "I":
            put(due(), "")
            at += 1

    def flush(kind: pa.DataType) -> pa.RecordBatch:
        columns = list(zip(*out)) or [[]] * 4
        out.clear()
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (kind, pa.int64(), pa.string(), pa.string()))],
                                          ["conv_id", "turn", "role", "text"])

    kind = None
    for batch in batches:
        kind = batch.column(0).type
        for key, plan, role, text in zip(*(c.to_pylist() for c in batch.columns)):
            if plan is not None:
                insert()
                conv, edits, at, turn, last = key, plan, 0, 0, NOTHING
                continue
            insert()
            edit = edits[at]
            at += 1
            if edit != "D":
                put(role if edit == "K" else due(), text)
        yield flush(kind)
    if kind is not None:
        insert()
        yield flush(kind)


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of every repaired conversation: its ``role:text`` entries, joined by line breaks.

    Takes the result of ``repaired_conversations`` as it is, since it relies on its order.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, running = None, None
        for batch in batches:
            done = []
            for key, turn, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if turn == 0:
                    if running:
                        done.append((conv, running.hexdigest()))
                    conv, running = key, hashlib.sha256()
                else:
                    running.update(b"\n")
                running.update(f"{role}:{text}".encode())
            yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], batch.column(0).type), pa.array([d[1] for d in done], pa.string())],
                                             ["conv_id", "sha256"])
            kind = batch.column(0).type
        if running:
            yield pa.RecordBatch.from_arrays([pa.array([conv], kind), pa.array([running.hexdigest()])], ["conv_id", "sha256"])

    kind = repaired.schema["conv_id"].dataType.simpleString()
    return repaired.mapInArrow(digest, f"conv_id {kind}, sha256 string")
