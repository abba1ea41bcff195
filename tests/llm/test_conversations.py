"""Conversation repair against a search through all edits.  All chats here are made up for the test."""

import functools
import hashlib
import itertools
import random

from marktspur.llm import conversations as C


def cheapest(roles, faults):
    """All edit series by plain recursion; at most two insertions in a row can help."""

    @functools.cache
    def rest(at, before, inserted):
        found = [(0, "")] if at == len(roles) and before in ("", "a") else []
        expected = "a" if before == "u" else "u"
        if inserted < 2:
            found += [(3 + c, "I" + s) for c, s in rest(at, expected, inserted + 1)]
        if at < len(roles):
            found += [(4 + c, "D" + s) for c, s in rest(at + 1, before, 0)]
            if faults[at] not in "bd":
                extra = 3 * (faults[at] == "t")
                found += [(3 + extra + c, "R" + s) for c, s in rest(at + 1, expected, 0)]
                if roles[at] == expected or (roles[at] == "s" and before == ""):
                    found += [(extra + c, "K" + s) for c, s in rest(at + 1, roles[at], 0)]
        return [min(found)] if found else []

    return rest(0, "", 0)[0]


def test_edits_are_the_cheapest(monkeypatch):
    rng = random.Random(2)
    cases = [("".join(r), "." * n) for n in range(5) for r in itertools.product("sua?", repeat=n)]
    cases += [("".join(rng.choices("suua?a", k=n)), "".join(rng.choices("...bdt", k=n))) for n in range(1, 40) for _ in range(30)]
    for size in (3, 16):  # conversations longer than one search
        monkeypatch.setattr(C, "SEARCHED", size)
        for roles, faults in cases:
            assert C.best_edits(roles, faults) == cheapest(roles, faults), (roles, faults)


def test_very_long_conversation():
    cost, letters = C.best_edits("u" * 20_000, "." * 20_000)
    assert cost == 30_000 and letters == "KR" * 10_000  # every second message changes its role


def repair(spark, rows):
    ordered = C.in_order(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, place string"))
    found = C.diagnose(ordered)
    texts = C.repaired(ordered, found)
    digests = {r.conv_id: r.sha256 for r in C.text_digests(texts).collect()}
    lines = {}
    for r in texts.orderBy("place", "part").collect():
        lines.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert digests == {k: hashlib.sha256("\n".join(v).encode()).hexdigest() for k, v in lines.items()}
    return {r.conv_id: r for r in found.collect()}, lines


def test_faults_and_texts(spark):
    rows = [(1, 0, "system", "Be kind.", "x"), (1, 2, "user", "Hi!", "x"), (1, 2, "user", "Hi!", "x"), (1, 5, "assistant", "cut off he", None),
            (2, None, "user", "First?", "x"), (2, 1, "user", "Second? \n", "x"), (2, 1, "assistant", " \t", "x"), (3, None, None, None, None)]
    found, lines = repair(spark, rows)
    assert found[1][1:8] == (3, 0, 1, 1, 1, 7, "KKDK")
    assert lines[1] == ["system:Be kind.", "user:Hi!", "assistant:cut off he"]
    assert found[2][1:8] == (0, 1, 0, 0, 0, 7, "KDR")
    assert found[3][1:8] == (0, 1, 0, 0, 0, 4, "D") and 3 not in lines


def test_one_conversation_over_many_tasks(spark):
    rows = [(7, turn, "ua"[turn % 2].replace("u", "user").replace("a", "assistant"), f"Line {turn}.", "") for turn in range(5000)]
    found, lines = repair(spark, rows)
    assert (found[7].cost, found[7].audit, len(lines[7])) == (0, "K" * 5000, 5000)
    assert lines[7][4999] == "assistant:Line 4999."


def test_no_messages(spark):
    assert repair(spark, []) == ({}, {})
