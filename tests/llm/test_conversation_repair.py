"""Conversation repair against all edits there are, on made-up chat turns."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import pytest

from churnlab.llm import conversation_repair as repairs

ROWS = "turn long, conv_id long, role string, text string, letters string, place int"


def all_repairs(roles, faults, most):
    """(cost, edits) of every way to edit the turns into a sound conversation, with at most ``most`` inserted turns."""
    found = []

    def go(i, made, cost, edits, inserted):
        if not re.fullmatch(r"s?(ua)*u?", made):
            return
        if i == len(roles) and re.fullmatch(r"(s?(ua)+)?", made):
            found.append((cost, edits))
        if inserted < most:
            for role in "ua":
                go(i, made + role, cost + 3, edits + "I", inserted + 1)
        if i < len(roles):
            go(i + 1, made, cost + 4, edits + "D", inserted)
            if faults[i] in "ok truncated":
                extra = 3 * (faults[i] == "truncated")
                go(i + 1, made + roles[i], cost + extra, edits + "K", inserted)
                for role in "ua":
                    go(i + 1, made + role, cost + extra + 3, edits + "R", inserted)

    go(0, "", 0, "", 0)
    return min(found)


def letter(role, fault):
    return repairs.LETTERS["suax".index(role) * 4 + ["ok", "truncated", "blank", "duplicate"].index(fault)]


def test_edits_are_the_cheapest_and_first_in_order():
    rng = random.Random(1)
    cases = [("".join(c), ["ok"] * n) for n in range(4) for c in itertools.product("suax", repeat=n)]
    for _ in range(150):
        n = rng.randint(3, 6)
        cases.append(("".join(rng.choices("suax", [1, 4, 4, 1], k=n)), rng.choices(["ok", "truncated", "blank", "duplicate"], [5, 2, 1, 1], k=n)))
    for roles, faults in cases:
        assert repairs.cheapest_edits("".join(map(letter, roles, faults))) == all_repairs(roles, faults, 3), (roles, faults)


def test_a_long_conversation_is_repaired_like_its_parts():
    part, sound = "".join(letter(r, "ok") for r in "uaaua"), letter("u", "ok") + letter("a", "ok")
    cost, edits = repairs.cheapest_edits((part + sound * 3) * 500)
    assert cost == 500 * 3 and len(edits.replace("I", "")) == 11 * 500 and edits.count("I") + edits.count("R") == 500


def plain_repair(rows):
    """Each conversation's faults, edits and repaired lines, one turn after the other."""
    out = {}
    for conv in {r[1] for r in rows}:
        own = sorted(((t is not None, t or 0, r or "", x or "") for t, c, r, x, *_ in rows if c == conv))
        roles = "".join((r[2][:1] if r[2][:1] in tuple("sua") else "x") for r in own)
        faults, seen = [], set()
        for *_, role, text in own:
            body = text.strip(" \t\n\x0b\f\r")
            faults.append("blank" if not body else "duplicate" if (role, text) in seen else "ok" if body[-1] in ".!?" else "truncated")
            seen.add((role, text))
        turns = [r[1] for r in own if r[0]]
        gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
        cost, audit = all_repairs(roles, faults, 3)
        lines, rest, last = [], iter(own), ""
        for edit in audit:
            row = next(rest) if edit != "I" else (0, 0, "", "")
            if edit != "D":
                last = row[2] if edit == "K" else "assistant" if last[:1] == "u" else "user"
                lines.append(f"{last}:{row[3]}")
        out[conv] = (gaps, *(faults.count(x) for x in ("blank", "duplicate", "truncated")), illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())
    return out


def test_report_matches_a_plain_repair(spark):
    rng = random.Random(2)
    texts = ["Hello there.", "Hello there.", "Why?", "It stops here", " \n", "", None, "Good!\n ", "naïve é."]
    rows = []
    for conv in [None, *range(80)]:
        rows += [(rng.choice([None, 7, k, k, k + 1]), conv, rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None]), rng.choice(texts), "x", 0)
                 for k in range(rng.randint(1, 6))]
        rows += rows[-1:] * rng.choice([0, 0, 1])
    df = spark.createDataFrame(rows, ROWS)
    got = {r[0]: tuple(r)[1:] for r in repairs.repair_report(df, df.union(spark.createDataFrame([(1, 999, "user", "", "", 0)], ROWS))).collect()}
    assert got.pop(999) == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert got == plain_repair(rows)


def test_one_turn_repeated_many_times_and_no_turns(spark):
    df = spark.createDataFrame([(0, 1, "user", "Hi.", "", 0), (1, 1, "assistant", "Yes.", "", 0)] + [(2, 1, "user", "Hi.", "", 0)] * 5000, ROWS)
    row = repairs.repair_report(df, df).first()
    assert row.duplicate == 5000 and row.audit == "KK" + "D" * 5000 and row.cost == 20000
    assert repairs.repair_report(df.limit(0), df.limit(0)).count() == 0
