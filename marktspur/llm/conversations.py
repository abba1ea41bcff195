"""Repair of conversations whose messages are damaged or out of turn.

A sound conversation is empty, or an optional system message and then turns of user and assistant,
ended by the assistant.  Each conversation gets the cheapest edits that make it so:

| edit | letter | cost |
|---|---|---|
| keep a message as it is | K | 0 |
| give it the role of user or assistant | R | 3 |
| delete it; blank and repeated messages must go | D | 4 |
| insert an empty message of user or assistant | I | 3 |
| leave a cut-off message in | | 3 more |

Of several cheapest series of edits, the one whose letters come first in ASCII order counts.
The search is depth-first branch and bound.  Only one letter per message is gathered for it;
texts stay where they are until the edits are applied.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marktspur.llm.tables import stored

BLANKS = " \t\n\x0b\x0c\r"
KEEP, REROLE, DELETE, INSERT, CUT_OFF = 0, 3, 4, 3, 3
START, SYSTEM, USER, ASSISTANT = range(4)  # the message that came last
ROLE_AFTER = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
KEPT = {("s", START): SYSTEM, ("u", START): USER, ("u", SYSTEM): USER, ("u", ASSISTANT): USER, ("a", USER): ASSISTANT}
SEARCHED = 16  # messages searched at a time
IMPOSSIBLE = float("inf")


def edits(role: str, fault: str, state: int) -> list[tuple[str, int, int]]:
    """(letter, cost, state after it) of each way to deal with one message."""
    found = [("D", DELETE, state)]
    if fault not in "bd":
        extra = CUT_OFF if fault == "t" else 0
        if (role, state) in KEPT:
            found.append(("K", KEEP + extra, KEPT[role, state]))
        found.append(("R", REROLE + extra, ROLE_AFTER[state]))
    return found


@lru_cache(maxsize=100_000)
def search(roles: str, faults: str, first: int, ends: tuple[float, ...] | None) -> tuple[float, str, int]:
    """(cost, letters, last state) of the best edits of some messages that follow the state ``first``.

    ``ends`` has the cost of all later messages by the state before them; None: there are none.
    Insertions before a later message belong to that one, so none follows the last message here
    unless the conversation ends with it.
    """
    last = len(roles)
    costs_after = ends or (0, IMPOSSIBLE, IMPOSSIBLE, 0)
    bounds = [min(costs_after)]            # what the messages from each place on cost at least
    for role, fault in zip(reversed(roles), reversed(faults)):
        bounds.append(bounds[-1] + min(cost for state in ROLE_AFTER for _, cost, _ in edits(role, fault, state)))
    bounds.reverse()
    best = (IMPOSSIBLE, "", first)
    reached: dict[tuple[int, int], tuple[float, str]] = {}  # the best way so far to each place and state
    stack = [(0, first, 0, "")]
    while stack:
        at, state, cost, letters = stack.pop()
        if (cost + bounds[at], letters) >= best[:2] or reached.get((at, state), (IMPOSSIBLE, "")) <= (cost, letters):
            continue
        reached[at, state] = cost, letters
        if at == last:
            best = min(best, (cost + costs_after[state], letters, state))
        ways = [(letter, price, after, at + 1) for letter, price, after in edits(roles[at], faults[at], state)] if at < last else []
        if at < last or ends is None:
            ways.append(("I", INSERT, ROLE_AFTER[state], at))
        ways.sort(key=lambda way: (way[1] + bounds[way[3]], way[0]), reverse=True)  # the cheapest is tried first
        stack += [(place, after, cost + price, letters + letter) for letter, price, after, place in ways]
    return best


def best_edits(roles: str, faults: str) -> tuple[int, str]:
    """(cost, letters) for a whole conversation: a letter of "sua" or another per role; b(lank), d(ouble), t(runcated) or "." per fault.

    Works from the last messages to the first, a few at a time, for every state that they can follow.
    """
    found: list[list[tuple[float, str, int]]] = []
    ends = None
    for start in reversed(range(0, max(len(roles), 1), SEARCHED)):
        some = slice(start, start + SEARCHED)
        found.append([search(roles[some], faults[some], state, ends) for state in (ROLE_AFTER if start else [START])])
        ends = tuple(cost for cost, _, _ in found[-1])
    state, letters = START, []
    for choices in reversed(found):
        _, some, state = choices[state]
        letters.append(some)
    return int(ends[START]), "".join(letters)


def steps(roles: str, letters: str) -> list[str]:
    """What becomes of each message: = stays, - goes, U or A: new role; u and a are inserted beside it."""
    state, found, some, place = START, [], "", 0
    for letter in letters:
        if letter == "D":
            some += "-"
        elif letter == "K":
            some, state = some + "=", KEPT[roles[place], state]
        else:
            state = ROLE_AFTER[state]
            mark = "u" if state == USER else "a"
            some += mark if letter == "I" else mark.upper()
        if letter != "I":
            found.append(some)
            some, place = "", place + 1
    return [*found[:-1], found[-1] + some] if found else []


def repair(groups: pa.Array) -> pa.Array:
    """Cost, letters and steps for each conversation, given as runs of its messages."""
    rows = []
    for runs in groups.to_pylist():
        roles, faults = "".join(r["roles"] for r in runs), "".join(r["faults"] for r in runs)
        cost, letters = best_edits(roles, faults)
        todo, at, by_run = steps(roles, letters), 0, []
        for run in runs:
            by_run.append({"start": run["start"], "steps": todo[at:at + len(run["roles"])]})
            at += len(run["roles"])
        rows.append({"cost": cost, "audit": letters, "runs": by_run,
                     "illegal": sum(pair not in ("su", "ua", "au") for pair in map("".join, zip(roles, roles[1:])))})
    return pa.array(rows, pa.struct({"cost": pa.int64(), "audit": pa.string(), "illegal": pa.int64(),
                                     "runs": pa.list_(pa.struct({"start": pa.int64(), "steps": pa.list_(pa.string())}))}))


def in_order(messages: DataFrame) -> DataFrame:
    """conv_id, turn, role, text and ``place``, which counts up through each conversation.  Stored.

    Messages are ordered by turn, null first, then role and text; null roles and texts are empty.
    A long conversation is spread over many tasks.
    """
    rows = messages.select("conv_id", F.col("turn").cast("long").alias("turn"), *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    rows = rows.repartitionByRange("conv_id", "turn", "role", F.left("text", F.lit(40)))
    return stored(rows.sortWithinPartitions("conv_id", "turn", "role", "text")
                  .withColumn("place", F.monotonically_increasing_id()), "messages")


def diagnose(rows: DataFrame) -> DataFrame:
    """One row per conversation of ``in_order`` rows: its faults, cheapest repair (``cost``, ``audit``) and ``runs`` for ``repaired``.

    gaps: turns missing between the lowest and the highest one.  Each message has one fault at most:
    blank, else duplicate (same role and text as an earlier one), else truncated (no . ! or ? at its end).
    illegal: neighbours whose roles do not follow one another.
    """
    end = F.rtrim("text", F.lit(BLANKS))
    initial = F.left("role", F.lit(1))
    slim = rows.select("conv_id", "turn", "place", F.md5(F.concat_ws("\0", "role", "text")).alias("same"),
                       F.when(initial.isin("s", "u", "a"), initial).otherwise("?").alias("role"),
                       F.when(end == "", "b").when(~F.right(end, F.lit(1)).isin(".", "!", "?"), "t").otherwise(".").alias("fault"))
    firsts = slim.groupBy("conv_id", "same").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first"))
    slim = slim.join(firsts, "place", "left").withColumn(
        "fault", F.when((F.col("fault") != "b") & F.col("first").isNull(), "d").otherwise(F.col("fault")))
    joined = lambda field: F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", field))), lambda m: m[field]), "")
    runs = slim.groupBy("conv_id", F.shiftright("place", 10).alias("run")).agg(
        F.min("place").alias("start"), joined("role").alias("roles"), joined("fault").alias("faults"),
        *[F.count_if(F.col("fault") == name[0]).alias(name) for name in ("blank", "duplicate", "truncated")])
    turns = slim.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"))
    solve = F.arrow_udf(repair, "struct<cost: long, audit: string, illegal: long, runs: array<struct<start: long, steps: array<string>>>>")
    whole = runs.groupBy("conv_id").agg(
        *[F.sum(name).alias(name) for name in ("blank", "duplicate", "truncated")],
        F.array_sort(F.collect_list(F.struct("start", "roles", "faults"))).alias("runs"))
    return stored(whole.withColumn("repair", solve("runs")).join(turns.withColumnRenamed("conv_id", "id"), F.col("conv_id").eqNullSafe(F.col("id")))
                  .select("conv_id", "gaps", "blank", "duplicate", "truncated", "repair.illegal", "repair.cost", "repair.audit", "repair.runs"), "repairs")


def repaired(rows: DataFrame, diagnosed: DataFrame) -> DataFrame:
    """The messages after repair: conv_id, role and text, in order of ``place`` and ``part``."""
    todo = diagnosed.select(F.inline("runs")).select("steps", F.explode(F.sequence(F.lit(0), F.size("steps") - 1)).alias("i"), "start")
    todo = todo.select((F.col("start") + F.col("i")).alias("place"), F.get("steps", F.col("i")).alias("marks"))
    return (rows.join(todo, "place").select("*", F.posexplode(F.split("marks", "")).alias("part", "mark")).filter("mark NOT IN ('-', '')")
            .select("conv_id", "place", "part",
                    F.when(F.col("mark") == "=", F.col("role")).when(F.lower("mark") == "u", "user").otherwise("assistant").alias("role"),
                    F.when(F.col("mark").isin("u", "a"), "").otherwise(F.col("text")).alias("text")))


def text_digests(messages: DataFrame) -> DataFrame:
    """Lower-case hex SHA-256 of each conversation's lines "role:text", joined by line breaks.

    A hash needs its text in order, so one task reads a whole conversation, but holds a batch of it at a time.
    """

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = lambda: pa.RecordBatch.from_pydict({"conv_id": pa.array([current], id_type), "sha256": [digest.hexdigest()]})
        digest = None
        for batch in batches:
            id_type = batch.schema.field("conv_id").type
            for conversation, line in zip(batch["conv_id"].to_pylist(), batch["line"].to_pylist()):
                if digest is None or conversation != current:
                    if digest is not None:
                        yield row()
                    digest, current = hashlib.sha256(line.encode()), conversation
                else:
                    digest.update(b"\n" + line.encode())
        if digest is not None:
            yield row()

    lines = messages.select("conv_id", "place", "part", F.concat("role", F.lit(":"), "text").alias("line"))
    lines = lines.repartition("conv_id").sortWithinPartitions("conv_id", "place", "part").select("conv_id", "line")
    return lines.mapInArrow(digests, f"conv_id {messages.schema['conv_id'].dataType.simpleString()}, sha256 string")
