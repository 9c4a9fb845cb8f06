"""Conversation repair against a search of all edits. All messages are made up for the tests."""

import hashlib
import heapq
import random
import re

import pytest

from tablewright.llm import conversations
from tablewright.llm.conversations import audit_conversations, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, place int"
INITIAL = {"s": "system", "u": "user", "a": "assistant"}


def cheapest(rows):
    """Dijkstra over (messages done, roles so far), audits in alphabetical order."""
    heap, seen = [(0, "", 0, "", ())], set()
    while heap:
        cost, audit, at, roles, out = heapq.heappop(heap)
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, out
        state = (at, roles[-1:], len(roles) == 1)
        if state in seen:
            continue
        seen.add(state)
        follows = {"": "sua", "s": "u", "u": "a", "a": "u"}[roles[-1:]]
        for role in "ua":
            if role in follows and (roles or role == "u"):
                heapq.heappush(heap, (cost + 3, audit + "I", at, roles + role, (*out, f"{INITIAL[role]}:")))
        if at < len(rows):
            role, text, fault = rows[at]
            heapq.heappush(heap, (cost + 4, audit + "D", at + 1, roles, out))
            if fault not in ("blank", "duplicate"):
                extra = 3 * (fault == "truncated")
                if role[:1] and role[:1] in follows and (roles or role[:1] != "a"):
                    heapq.heappush(heap, (cost + extra, audit + "K", at + 1, roles + role[0], (*out, f"{role}:{text}")))
                for to in "ua":
                    if to in follows and (roles or to == "u"):
                        heapq.heappush(heap, (cost + extra + 3, audit + "R", at + 1, roles + to, (*out, f"{INITIAL[to]}:{text}")))


def plain(rows):
    rows = sorted((-1 if t is None else t, " " if r is None else r, " " if x is None else x) for t, r, x in rows)
    seen, judged = set(), []
    for _, role, text in rows:
        rest = text.rstrip(" \t\n\x0b\f\r")
        fault = "blank" if not rest else "duplicate" if (role, text) in seen else "truncated" if rest[-1] not in ".!?" else ""
        seen.add((role, text))
        judged.append((role, text, fault))
    turns = {t for t, _, _ in rows if t >= 0}
    count = lambda fault: sum(f == fault for _, _, f in judged)
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(judged, judged[1:]))
    cost, audit, out = cheapest(judged)
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    return (gaps, count("blank"), count("duplicate"), count("truncated"), illegal, cost, audit, hashlib.sha256("\n".join(out).encode()).hexdigest()), list(out)


@pytest.fixture(scope="module")
def talks():
    rng = random.Random(8)
    texts = ["Yes.", "No!", "cut off", " \n", "", None, " ", "Tabs end. \t"]
    roles = ["user"] * 5 + ["assistant"] * 5 + ["system"] * 2 + ["tool", None, "", "usher"]
    row = lambda n: (rng.choice([None, *range(n)]), rng.choice(roles), rng.choice([*texts, *(f"Said {rng.random()}." for _ in range(9))]))
    talks = {i: [row(9) for _ in range(rng.randint(1, 9))] for i in range(150)}
    talks |= {1000 + i: [row(300) for _ in range(200)] for i in range(3)}
    talks[2000] = [(3, "user", "Again.")] * 40 + [(None, None, None)] * 3 + [(4, "user", "Again."), (5, "assistant", "Fine.")]
    return talks


@pytest.mark.parametrize("piece_rows", [3, 50, 512])
def test_cheapest_repair(spark, talks, monkeypatch, piece_rows):
    monkeypatch.setattr(conversations, "PIECE_ROWS", piece_rows)
    rows = spark.createDataFrame([(i, *r, 0) for i, talk in talks.items() for r in talk], SCHEMA)
    expected = {i: plain(talk) for i, talk in talks.items()}
    assert {r.conv_id: r[1:] for r in audit_conversations(rows).collect()} == {i: e[0] for i, e in expected.items()}
    said = {}
    for r in sorted(repair_conversations(rows).collect(), key=lambda r: r.place):
        said.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert said == {i: e[1] for i, e in expected.items() if e[1]}


def test_no_conversations(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert audit_conversations(none).count() == repair_conversations(none).count() == 0
    assert audit_conversations(spark.createDataFrame([(None, None, None, None, None)], SCHEMA)).first()[1:8] == (0, 1, 0, 0, 0, 4, "D")
