"""Repairs equal the cheapest path through all edits, on conversations made up for the tests."""

import hashlib
import heapq
import random
import re

from ridgeline.llm import conversation_repair
from ridgeline.llm.conversation_repair import conversation_checksums, repair_conversations

AFTER = {"": "su", "s": "u", "u": "a", "a": "u"}  # roles that may follow


def cheapest(rows):
    """(faults, cost, audit, turns) of the cheapest repair, by a search over all edits in order of cost."""
    seen, faults = set(), []
    for role, text in rows:
        marks = re.findall(r"[^\x20\x09-\x0D]", text)
        faults.append("b" if not marks else "d" if (role, text) in seen else "t" if marks[-1] not in ".!?" else "-")
        seen.add((role, text))
    done, heap = set(), [(0, "", 0, "", ())]
    while True:
        cost, audit, i, last, turns = heapq.heappop(heap)
        if (i, last) in done:
            continue
        done.add((i, last))
        if i == len(rows) and last in ("", "a"):
            return faults, cost, audit, turns
        new = [(name[0], name) for name in ("user", "assistant") if name[0] in AFTER[last]]
        for role, name in new:
            heapq.heappush(heap, (cost + 3, audit + "I", i, role, turns + ((name, ""),)))
        if i == len(rows):
            continue
        role, text = rows[i]
        heapq.heappush(heap, (cost + 4, audit + "D", i + 1, last, turns))
        if faults[i] in "t-":
            extra = 3 * (faults[i] == "t")
            if role[:1] and role[0] in AFTER[last]:
                heapq.heappush(heap, (cost + extra, audit + "K", i + 1, role[0], turns + ((role, text),)))
            for other, name in new:
                heapq.heappush(heap, (cost + 3 + extra, audit + "R", i + 1, other, turns + ((name, text),)))


def _check(spark, conversations):
    rows = [(c, n, role, text) for c, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "0 as place")
    report, turns = repair_conversations(table)
    sums = {r.conversation: r.sha256 for r in conversation_checksums(turns).collect()}
    found = {r.conversation: r for r in report.collect()}
    assert set(found) == set(conversations)
    for c, made in conversations.items():
        faults, cost, audit, repaired = cheapest(made)
        r = found[c]
        assert (r.blank, r.duplicate, r.truncated) == tuple(faults.count(x) for x in "bdt")
        assert (r.gaps, r.cost, r.audit) == (0, cost, audit)
        pairs = [a[0][:1] + b[0][:1] for a, b in zip(made, made[1:])]
        assert r.illegal == sum(p not in ("su", "ua", "au") for p in pairs)
        lines = "\n".join(f"{role}:{text}" for role, text in repaired)
        assert sums.get(c) == (hashlib.sha256(lines.encode()).hexdigest() if repaired else None)


def _made_up(rng, n):
    return [(rng.choice(["user", "assistant", "user", "assistant", "system", "tool"]),
             rng.choice(["Yes.", "Why?", "cut of", "", f"Number {rng.random()}.", f"Number {rng.random()}!"])) for _ in range(n)]


def test_repairs_are_the_cheapest(spark):
    rng = random.Random(2)
    _check(spark, {c: _made_up(rng, rng.randint(1, 14)) for c in range(400)})


def test_long_conversations_are_parsed_in_pieces(spark, monkeypatch):
    monkeypatch.setattr(conversation_repair, "PIECE", 7)
    rng = random.Random(3)
    _check(spark, {c: _made_up(rng, n) for c, n in enumerate([300, 1, 25, 8, 64])})


def test_null_columns_and_empty_tables(spark):
    rows = [(1, None, "user", "Hi."), (1, 5, None, "Hello."), (1, 8, "user", None), (None, 1, "user", "Lost."),
            (2, None, None, None)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    report, turns = repair_conversations(table)
    found = {r.conversation: tuple(r)[1:] for r in report.collect()}
    assert found == {1: (2, 1, 0, 0, 2, 7, "KRD"), 2: (0, 1, 0, 0, 0, 4, "D")}
    assert [(r.role, r.text) for r in turns.orderBy("position", "part").collect()] == [("user", "Hi."), ("assistant", "Hello.")]
    report, turns = repair_conversations(table.limit(0))
    assert report.collect() == turns.collect() == conversation_checksums(turns).collect() == []
