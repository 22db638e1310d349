"""Repaired conversations against all possible edits of short ones, and against a plain walk over made-up turns."""

import random
import re
from hashlib import sha256
from itertools import product

import pytest

from cuadra.llm import conversations
from cuadra.llm.conversations import Costs

FULL = re.compile("(s?(ua)+)?")


def outcomes(rows, costs):
    """Cost and letters of all edits, with up to two inserts at any place, that leave a whole conversation."""
    for edits in product(*[[(i, e) for i in ("", "I", "II") for e in "KRD"] for _ in rows], [("", ""), ("I", ""), ("II", "")]):
        letters, roles, cost = "".join(i + e for i, e in edits), "", 0
        for (inserts, edit), row in zip(edits, [*rows, ""]):
            for letter in inserts + edit:
                if letter in "IR":
                    roles += "a" if roles.endswith("u") else "u"
                if letter == "K":
                    roles += row.lower()
                if letter in "KR" and row.isdigit():
                    cost += 10**9
                cost += {"I": costs.insert, "R": costs.rerole, "D": costs.delete, "K": 0}[letter] + costs.cut_off * (letter in "KR" and row.isupper())
        if FULL.fullmatch(roles):
            yield cost, letters


@pytest.mark.parametrize("costs", [Costs(), Costs(rerole=3, delete=4, insert=1, cut_off=2), Costs(2, 2, 2, 0)])
def test_cheapest_of_all_edits(costs):
    rng = random.Random(1)
    for _ in range(60):
        rows = "".join(rng.choice("suaxUASua12") for _ in range(rng.randint(0, 4)))
        # the same whether parsed whole or row by row
        for parts in ([rows], list(rows)):
            ways, found = [], []
            for part in parts:
                some = [(b, a, c, x) for b in conversations.TOPS for a, (c, x) in conversations.parse(part, b, costs).items()]
                places = sorted({x for *_, x in some})
                ways.append([{"before": b, "after": a, "cost": c, "place": places.index(x)} for b, a, c, x in some])
                found.append({(b, a): x for b, a, _, x in some})
            cost, tops, inserts = conversations.cheapest(ways, costs)
            assert (cost, "".join(f[t] for f, t in zip(found, tops)) + "I" * inserts) == min(outcomes(rows, costs)), rows


def plain(turns):
    """Report and repaired text of one conversation, one turn after the other."""
    turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1] or "", t[2] or ""))
    seen, rows, faults, blanks = set(), [], {"blank": 0, "duplicate": 0, "truncated": 0}, " \t\n\x0b\x0c\r"
    for _, role, text in turns:
        role, text = role or "", text or ""
        end = text.strip(blanks)
        fault = "blank" if not end else "duplicate" if (role, text) in seen else None if end[-1] in ".!?" else "truncated"
        seen.add((role, text))
        rows.append((role, text, fault))
        if fault:
            faults[fault] += 1
    heads = {"": (0, "", ())}  # last role so far: cost, letters, repaired turns; inserts never pay at these costs
    for role, text, fault in rows:
        new = {}
        for last, (cost, letters, kept) in heads.items():
            edits = [(cost + 2, letters + "D", kept, last)]
            if fault in (None, "truncated"):
                wanted = "a" if last == "u" else "u"
                more = cost + 5 * (fault == "truncated")
                if role[:1] == wanted or role[:1] == "s" and not last:
                    edits.append((more, letters + "K", (*kept, f"{role}:{text}"), role[0]))
                edits.append((more + 1, letters + "R", (*kept, {"u": "user", "a": "assistant"}[wanted] + ":" + text), wanted))
            for *edit, at in edits:
                new[at] = min(new.get(at, tuple(edit)), tuple(edit))
        heads = new
    cost, letters, kept = min(h for last, h in heads.items() if last in ("", "a"))
    numbers = [t for t, *_ in turns if t is not None]
    pairs = [a[0][:1] + b[0][:1] for a, b in zip(rows, rows[1:])]
    return (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0, *faults.values(), sum(p not in ("su", "ua", "au") for p in pairs),
            cost, letters, sha256("\n".join(kept).encode()).hexdigest())


@pytest.mark.parametrize("size", [1000, 3])
def test_same_as_a_plain_walk(spark, monkeypatch, size):
    """Made-up turns with nulls, ties, repeats and a long conversation; the length of slices makes no difference."""
    monkeypatch.setattr(conversations, "SLICE", size)
    rng = random.Random(2)
    some = lambda n: [(rng.choice([None, *range(n)]), rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None]),
                       rng.choice(["Yes.", "No!", " \n", "cut off", None, "Ünd? \t", "x" * 5000 + ".", f"{rng.random()}."])) for _ in range(n)]
    made = {k: some(rng.randint(1, 9)) for k in range(60)} | {99: some(150)}
    turns = spark.createDataFrame([(k, *t, "x", 1) for k, x in made.items() for t in x] + [(None, 1, "user", "No.", "x", 1)],
                                  "conv_id long, turn long, role string, text string, slice string, row long")
    report, repaired = conversations.repair_conversations(turns)
    found = {r.conv_id: tuple(r)[1:] for r in report.collect()}
    digests = {r.conv_id: r.sha256 for r in conversations.transcript_digests(repaired).collect()}
    for k, x in made.items():
        assert (*found[k], digests.get(k, sha256(b"").hexdigest())) == plain(x), (k, x)
    assert len(found) == len(made)


def test_no_turns(spark):
    report, repaired = conversations.repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert report.count() == 0 and conversations.transcript_digests(repaired).count() == 0
