"""Repairs the structure of chat conversations with the fewest and cheapest edits.

A sound conversation is an optional system turn followed by pairs of a user and an assistant turn. Turns
can be kept, deleted or given the other role, and empty turns inserted, each at a cost. Blank and repeated
turns must go; turns that end without a sentence mark cost extra where they stay.

The cheapest edits follow from the cost of repairing the rest of a conversation, known for each role that
may come before it. These costs are computed from the end and kept only at every n-th of n^2 turns. Walking
forward, each block between two such checkpoints is computed again, so memory grows with the square root
of the length.

Turns are ordered by a distributed sort, and a conversation's structure reaches one task as one letter a
turn. Only the repaired turns of a conversation are read in order by one task, a batch at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlab.llm.common import SPACES, map_batches, saved

#: What the edits cost. A kept turn costs nothing.
DELETE, INSERT, REROLE, TRUNCATED = 4, 3, 3, 3
#: What may stand before the rest of a conversation: nothing, a system turn, a user turn, an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
NEVER = 1 << 60
#: A turn's letter stands for its role (system, user, assistant, other) and its fault (none, truncated, blank, duplicate).
LETTERS = "abcdefghijklmnop"
#: Turns whose letters are gathered at once before a conversation's are put together.
BLOCK_BITS = 16

Costs = tuple[int, int, int, int]


def _follow(state: int) -> int:
    """The only turn that may be inserted, or made by another role, after ``state``."""
    return ASSISTANT if state == USER else USER


def _with_inserts(start: int, system: int, user: int, assistant: int) -> Costs:
    user, assistant = min(user, INSERT + assistant), min(assistant, INSERT + user)
    return min(start, INSERT + user), min(system, INSERT + user), user, assistant


#: At the end, nothing or an assistant turn may come last.
END = _with_inserts(0, NEVER, NEVER, 0)


def _choices(letter: str, state: int) -> list[tuple[str, int, int]]:
    """(edit, cost, state after it) for a turn that comes after ``state``, in the order of the edits' letters."""
    role, fault = divmod(LETTERS.index(letter), 4)
    found = [("D", DELETE, state)]
    if fault < 2:
        extra, follow = TRUNCATED * fault, _follow(state)
        if role == follow - 1 or role == 0 and state == START:
            found.append(("K", extra, role + 1))
        found.append(("R", REROLE + extra, follow))
    return found


CHOICES = {letter: [_choices(letter, state) for state in range(4)] for letter in LETTERS}


def _before(letter: str, after: Costs) -> Costs:
    """The cost of repairing a turn and all after it, from that of all after it."""
    return _with_inserts(*(min(cost + after[then] for _, cost, then in choices) for choices in CHOICES[letter]))


def cheapest_edits(letters: str) -> tuple[int, str]:
    """The least cost, and the edits that reach it as letters (Delete, Insert, Keep, Rerole); of several, the first in order."""
    n = len(letters)
    step = isqrt(n) + 1
    kept, costs = {n: END}, END
    for i in range(n - 1, -1, -1):
        costs = _before(letters[i], costs)
        if i % step == 0:
            kept[i] = costs
    edits, state = [], START
    for begin in range(0, n + 1, step):
        end = min(begin + step, n)
        block = [kept[end]]
        for i in range(end - 1, begin - 1, -1):
            block.append(_before(letters[i], block[-1]))
        for i in range(begin, end + (end == n)):
            now = block[end - i]
            moved = False
            while not moved and (i < n or now[state]):
                options = [(edit, then) for edit, cost, then in (CHOICES[letters[i]][state] if i < n else []) if cost + block[end - i - 1][then] == now[state]]
                if now[_follow(state)] + INSERT == now[state]:
                    options.append(("I", _follow(state)))
                edit, state = min(options)
                edits.append(edit)
                moved = edit != "I"
        if end == n:
            break
    return kept[0][START], "".join(edits)


def structure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Faults, cost and edits of each (conv_id, letters)."""
    for batch in batches:
        rows = []
        for letters in batch.column(1).to_pylist():
            codes = [LETTERS.index(x) for x in letters]
            roles, faults = [c // 4 for c in codes], [c % 4 for c in codes]
            illegal = sum(pair not in ((0, 1), (1, 2), (2, 1)) for pair in zip(roles, roles[1:]))
            rows.append((faults.count(2), faults.count(3), faults.count(1), illegal, *cheapest_edits(letters)))
        columns = [pa.array(c, pa.string() if k == 5 else pa.int64()) for k, c in enumerate(zip(*rows))] if rows else [pa.array([], pa.int64())] * 5 + [pa.array([], pa.string())]
        yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["conv_id", "blank", "duplicate", "truncated", "illegal", "cost", "audit"])


def apply_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repaired turns from (conv_id, place, role, text, copies, audit); a conversation's edits come before its turns."""
    edits, at, line, last = "", 0, 0, ""
    for batch in batches:
        out = []

        def put(role: str | None, text: str | None) -> None:
            nonlocal line, last
            last = role or ("assistant" if last[:1] == "u" else "user")
            out.append((conv, line, last, text or ""))
            line += 1

        def insert() -> None:
            nonlocal at
            while edits[at:at + 1] == "I":
                put(None, None)
                at += 1

        for conv, role, text, copies, audit in zip(*(batch.column(k).to_pylist() for k in ("conv_id", "role", "text", "copies", "audit"))):
            if audit is not None:
                edits, at, line, last = audit, 0, 0, ""
                insert()
            for _ in range(copies):
                if edits[at] != "D":
                    put(role if edits[at] == "K" else None, text)
                at += 1
                insert()
        columns = zip(*out) if out else ([], [], [], [])
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string(), pa.string()))], names=["conv_id", "line", "role", "text"])


def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each conversation's ``role:text`` lines, which come in order."""
    current, digest = None, None
    for batch in batches:
        done = []
        for conv, line, role, text in zip(*(c.to_pylist() for c in batch.columns)):
            if line == 0:
                if digest:
                    done.append((current, digest.hexdigest()))
                current, digest = conv, hashlib.sha256()
            digest.update(f"{chr(10) if line else ''}{role}:{text}".encode())
        yield _digest_rows(done)
    if digest:
        yield _digest_rows([(current, digest.hexdigest())])


def _digest_rows(rows: list[tuple]) -> pa.RecordBatch:
    ids, values = zip(*rows) if rows else ([], [])
    return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(values, pa.string())], names=["id", "repaired_sha256"])


def repair(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What is wrong with each conversation of (conv_id, turn, role, text), and the repaired turns.

    The first table has conv_id, gaps (missing turn numbers), the numbers of blank, duplicate and truncated
    turns and of illegal neighbours, the cost of the repair and its edits (``audit``). The second has
    conv_id, line (from 0), role and text; a conversation's lines stand together and in order.

    Turns are ordered by number, null first; turns with the same number by role and text. Roles count by their
    first letter. A turn's first fault counts: blank, then duplicate (role and text occur earlier), then
    truncated. Null roles and texts are empty ones. Turns without conv_id form a conversation of their own.
    """
    own = ["conv_id", "turn", "role", "text"]
    rows = (turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", *(F.coalesce(F.col(c), F.lit("")).alias(c) for c in own[2:]))
            .groupBy(own).agg(F.count("*").alias("copies")))
    rows = saved(rows.repartitionByRange(*own).sortWithinPartitions(*own).withColumn("place", F.monotonically_increasing_id()), "conversation_turns")

    firsts = rows.groupBy("conv_id", "role", "text").agg(F.min("place").alias("place")).select("place", F.lit(0).alias("again"))
    body = F.btrim("text", F.lit(SPACES))
    fault = (F.when(body == "", 2).when(F.col("again").isNull(), 3).when(F.right(body, F.lit(1)).isin(".", "!", "?"), 0).otherwise(1))
    role = F.when(F.col("role").startswith("s"), 0).when(F.col("role").startswith("u"), 1).when(F.col("role").startswith("a"), 2).otherwise(3)
    letter = lambda fault: F.substring(F.lit(LETTERS), role * 4 + fault + 1, F.lit(1))
    letters = F.concat(letter(F.col("fault")), F.repeat(letter(F.when(F.col("fault") == 2, 2).otherwise(3)), F.col("copies").cast("int") - 1))
    in_order = lambda c: F.concat_ws("", F.transform(F.sort_array(F.collect_list(F.struct("place", c))), lambda x: x[c]))
    joined = (rows.join(firsts, "place", "left").withColumn("fault", fault).select("conv_id", "place", letters.alias("letters"))
              .groupBy("conv_id", F.shiftright("place", BLOCK_BITS).alias("block")).agg(in_order("letters").alias("letters"), F.min("place").alias("place"))
              .groupBy("conv_id").agg(in_order("letters").alias("letters")))
    edits = saved(map_batches(joined, structure, "conv_id long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"), "conversation_edits")

    gaps = rows.groupBy("conv_id").agg(F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps")).withColumnRenamed("conv_id", "id")
    faults = edits.join(gaps, F.col("conv_id").eqNullSafe(F.col("id"))).select("conv_id", "gaps", *edits.columns[1:])
    heads = edits.select("conv_id", F.lit(-1).cast("long").alias("place"), F.lit("").alias("role"), F.lit("").alias("text"), F.lit(0).cast("long").alias("copies"), "audit")
    both = rows.select("conv_id", "place", "role", "text", "copies", F.lit(None).cast("string").alias("audit")).union(heads)
    return faults, map_batches(both.repartition("conv_id").sortWithinPartitions("conv_id", "place"), apply_edits, "conv_id long, line long, role string, text string")


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The faults and edits of all ``conversations`` (conv_id), with a digest of the repaired turns.

    One that has no turns is sound: it has zeros, no edits and the digest of nothing.
    """
    faults, repaired = repair(turns)
    digest = map_batches(repaired, digests, "id long, repaired_sha256 string")
    same = F.col("conv_id").eqNullSafe(F.col("id"))
    ids = conversations.select(F.col("conv_id").cast("long").alias("id")).distinct()
    found = faults.join(digest, same, "left").drop("id")
    return (ids.join(found, same, "left")
            .select(F.col("id").alias("conv_id"), *(F.coalesce(c, F.lit(0)).alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
                    F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", F.lit(hashlib.sha256().hexdigest())).alias("repaired_sha256")))
