"""Repair of conversations whose turns are blank, repeated, cut off or out of order.

A conversation is a sequence of roles in the language of ``GRAMMAR``.  A
generalised LR parser reads the roles and at each row keeps, shifts under
another role, deletes, or first inserts what is missing.  Stacks with equal
tops accept the same continuations, so they are merged and the cheapest
edits stay; of equally cheap ones those whose letters come first in ASCII.

A conversation is parsed in slices of ``SLICE`` rows, each from every top that
may stand before it, and the cheapest way through the slices is chosen
afterwards.  So one conversation may hold most of the rows and is still
spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import sha256
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadra.llm.work import number_rows, written

#: A conversation (C): a system turn (s) if any, then pairs (P) of user (u) and assistant (a); or nothing.
GRAMMAR = (("C", ""), ("C", "T"), ("C", "sT"), ("T", "P"), ("T", "TP"), ("P", "ua"))
ROLES = {"u": "user", "a": "assistant"}
SLICE = 1000
BLANKS = " \t\n\x0b\x0c\r"


class Costs(NamedTuple):
    """What an edit costs; ``cut_off`` comes on top for a turn that stays although it breaks off."""
    rerole: int = 1
    delete: int = 2
    insert: int = 5
    cut_off: int = 5


def _closure(items: set[tuple[int, int]]) -> frozenset[tuple[int, int]]:
    more = {(k, 0) for rule, dot in items for k, (left, _) in enumerate(GRAMMAR) if GRAMMAR[rule][1][dot:dot + 1] == left}
    return frozenset(items) if more <= items else _closure(items | more)


def _automaton() -> tuple[list[frozenset], dict[tuple[int, str], int]]:
    """The parser's states, each a set of rules with the place reached in them, and the state after each symbol."""
    states, after = [_closure({(k, 0) for k, (left, _) in enumerate(GRAMMAR) if left == "C"})], {}
    for k, items in enumerate(states):
        for symbol in sorted({GRAMMAR[rule][1][dot] for rule, dot in items if dot < len(GRAMMAR[rule][1])}):
            new = _closure({(rule, dot + 1) for rule, dot in items if GRAMMAR[rule][1][dot:dot + 1] == symbol})
            if new not in states:
                states.append(new)
            after[k, symbol] = states.index(new)
    return states, after


STATES, AFTER = _automaton()
#: For each state the rule of the grammar that is complete there, but for those of the whole conversation; and whether one may end there.
DONE = [next((r for r, dot in items if dot == len(GRAMMAR[r][1]) and GRAMMAR[r][0] != "C"), None) for items in STATES]
ENDS = [any(dot == len(GRAMMAR[r][1]) and GRAMMAR[r][0] == "C" for r, dot in items) for items in STATES]


@lru_cache(maxsize=None)
def shift(stack: tuple[int, ...], role: str) -> tuple[int, ...] | None:
    """The stack after one more role and all reductions that it completes; None if the role can't stand there."""
    if (stack[-1], role) not in AFTER:
        return None
    stack += (AFTER[stack[-1], role],)
    while (rule := DONE[stack[-1]]) is not None:
        left, right = GRAMMAR[rule]
        stack = stack[:-len(right)]
        stack += (AFTER[stack[-1], left],)
    return stack


def _tops() -> dict[int, tuple[int, ...]]:
    """A stack for each top that can stand between two turns."""
    todo = [(0,)]
    for stack in todo:
        todo += [new for r in "sua" if (new := shift(stack, r)) and new not in todo]
    return {stack[-1]: stack for stack in reversed(todo)}


TOPS = _tops()


def with_inserts(heads: dict[int, tuple], costs: Costs) -> dict[int, tuple]:
    """``heads`` (top: cost, letters, stack) and what they reach by inserting turns."""
    heads, todo = dict(heads), list(heads)
    for top in todo:
        cost, letters, stack = heads[top]
        for role in ROLES:
            if new := shift(stack, role):
                head = (cost + costs.insert, letters + "I", new)
                if new[-1] not in heads or head < heads[new[-1]]:
                    heads[new[-1]] = head
                    todo.append(new[-1])
    return heads


@lru_cache(maxsize=100_000)
def parse(rows: str, top: int, costs: Costs) -> dict[int, tuple[int, str]]:
    """The cheapest edits of ``rows`` from ``top`` to each top after them: cost and letters (K, R, D, I).

    A row is the initial of its role (``x`` for any other), as a capital if
    its text breaks off, or as a digit if it has to go.  Turns are inserted
    only before a row.
    """
    heads = {top: (0, "", TOPS[top])}
    for row in rows:
        found: dict[int, tuple] = {}
        for cost, letters, stack in with_inserts(heads, costs).values():
            edits = [(cost + costs.delete, letters + "D", stack)]
            if not row.isdigit():
                cost += costs.cut_off * row.isupper()
                edits.append((cost, letters + "K", shift(stack, row.lower())))
                edits += [(cost + costs.rerole, letters + "R", shift(stack, r)) for r in ROLES]
            for edit in edits:
                if edit[2] and (edit[2][-1] not in found or edit < found[edit[2][-1]]):
                    found[edit[2][-1]] = edit
        heads = found
    return {t: (cost, letters) for t, (cost, letters, _) in heads.items()}


def cheapest(slices: Iterable[list[dict]], costs: Costs) -> tuple[int, list[tuple[int, int]], int]:
    """Total cost, the top before and after each slice, and the number of turns inserted at the end.

    A slice is a list of ways through it, with ``before``, ``after``, ``cost`` and
    the ``place`` of its letters in ASCII order.  Ways so far are told apart by such places too.
    """
    heads: dict[int, tuple] = {0: (0, 0, None)}
    for ways in slices:
        found: dict[int, tuple] = {}
        for w in ways:
            if w["before"] in heads:
                cost, place, path = heads[w["before"]]
                new = (cost + w["cost"], (place, w["place"]), (path, w["before"], w["after"]))
                if w["after"] not in found or new[:2] < found[w["after"]][:2]:
                    found[w["after"]] = new
        places = {p: k for k, p in enumerate(sorted({p for _, p, _ in found.values()}))}
        heads = {t: (cost, places[p], path) for t, (cost, p, path) in found.items()}
    ends = []
    for top, (cost, place, path) in heads.items():
        done = [h for t, h in with_inserts({top: (0, "", TOPS[top])}, costs).items() if ENDS[t]]
        ends.append((cost + min(done)[0], place, len(min(done)[1]), top, path))
    cost, _, inserts, _, path = min(ends, key=lambda e: e[:3])
    tops = []
    while path:
        path, before, after = path
        tops.append((before, after))
    return cost, tops[::-1], inserts


def edited(rows: str, letters: str, top: int) -> list[tuple[int | None, str | None]]:
    """The turns that ``letters`` leave of ``rows`` after ``top``: which row each was (None: inserted), and its new role if it has one."""
    out, stack, row = [], TOPS[top], 0
    for letter in letters:
        if letter != "D":
            role = rows[row].lower() if letter == "K" else next(r for r in ROLES if shift(stack, r))
            stack = shift(stack, role)
            out.append((None if letter == "I" else row, None if letter == "K" else ROLES[role]))
        row += letter != "I"
    return out


def numbered_turns(turns: DataFrame) -> DataFrame:
    """The turns in order with their ``fault``, place (``row``), ``slice``, and ``symbol`` for the parser."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = turns.filter("conv_id is not null").select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"), text.alias("text"),
                        F.spark_partition_id().alias("_read"))
    rows = number_rows(rows, ["conv_id", "turn", "role", "text", "_read"]).drop("_read")
    first = rows.groupBy("conv_id", "role", F.sha2("text", 256)).agg(F.min("row").alias("row")).select("row", F.lit(True).alias("_first"))
    end = F.rtrim("text", F.lit(BLANKS))
    fault = F.when(end == "", "blank").when(F.col("_first").isNull(), "duplicate").when(~F.right(end, F.lit(1)).isin(".", "!", "?"), "truncated")
    initial = F.when(F.substring("role", 1, 1).isin("s", "u", "a"), F.substring("role", 1, 1)).otherwise("x")
    marked = rows.join(first, "row", "left").withColumn("fault", fault).withColumn("slice", F.floor(F.col("row") / SLICE)).withColumn(
        "symbol", F.when(F.col("fault") == "truncated", F.upper(initial)).when(F.col("fault").isNotNull(), F.translate(initial, "suax", "1230"))
        .otherwise(initial))
    return written(marked.drop("_first"), "numbered_turns")


def repair_conversations(turns: DataFrame, costs: Costs = Costs()) -> tuple[DataFrame, DataFrame]:
    """Repair conversations with the cheapest edits.  Returns ``(report, repaired)``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    left aside, and so are rows without ``conv_id``.  Rows go by ``turn``, nulls
    first, then by role and text.  A null text is blank, a null role is none.  Blank texts and repeats of an
    earlier role and text have to go.  ``report`` has a row per conversation:
    ``gaps`` in its turns, rows by fault, ``illegal`` pairs of neighbours, ``cost`` and
    ``audit``, the edits' letters.  ``repaired`` has its turns in order of ``slice`` and ``place``;
    ``row`` is null for inserted ones.
    """
    rows = numbered_turns(turns)
    in_order = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("row", "symbol"))), lambda x: x["symbol"]), "")
    slices = rows.groupBy("conv_id", "slice").agg(F.min("row").alias("first_row"), in_order.alias("symbols"))

    @F.pandas_udf("illegal long, ways array<struct<before int, after int, cost long, place int, letters string>>")
    def ways(symbols: pd.Series) -> pd.DataFrame:
        out = []
        for s in symbols:
            roles = s.lower().translate(str.maketrans("1230", "suax"))
            found = [(b, a, cost, letters) for b in TOPS for a, (cost, letters) in parse(s, b, costs).items()]
            places = {x: k for k, x in enumerate(sorted({f[3] for f in found}))}
            out.append((sum(roles[k:k + 2] not in ("su", "ua", "au") for k in range(len(roles) - 1)),
                        [dict(zip(("before", "after", "cost", "place", "letters"), (*f[:3], places[f[3]], f[3]))) for f in found]))
        return pd.DataFrame(out, columns=["illegal", "ways"])

    slices = written(slices.withColumn("_w", ways("symbols")).select("conv_id", "slice", "first_row", "symbols", "_w.*"), "parsed_slices")
    short = F.transform("ways", lambda w: F.struct(*[w[c].alias(c) for c in ("before", "after", "cost", "place")]))
    ends = F.translate(F.lower(F.concat(F.left("symbols", F.lit(1)), F.right("symbols", F.lit(1)))), "1230", "suax")
    whole = slices.groupBy("conv_id").agg(F.sum("illegal").alias("illegal"), F.array_sort(F.collect_list(
        F.struct("slice", ends.alias("ends"), short.alias("ways")))).alias("slices"))

    @F.pandas_udf("cost long, between long, path array<struct<slice long, before int, after int, inserts int>>")
    def way(slices: pd.Series) -> pd.DataFrame:
        out = []
        for some in slices:
            cost, tops, inserts = cheapest([s["ways"] for s in some], costs)
            between = sum(a["ends"][1] + b["ends"][0] not in ("su", "ua", "au") for a, b in zip(some, some[1:]))
            last = len(tops) - 1
            out.append((cost, between, [{"slice": s["slice"], "before": b, "after": a, "inserts": inserts * (k == last)}
                                        for k, (s, (b, a)) in enumerate(zip(some, tops))]))
        return pd.DataFrame(out, columns=["cost", "between", "path"])

    whole = written(whole.withColumn("_w", way("slices")).select(
        "conv_id", (F.col("illegal") + F.col("_w.between")).alias("illegal"), "_w.cost", "_w.path"), "repaired_paths")
    letters = F.filter("ways", lambda w: (w["before"] == F.col("before")) & (w["after"] == F.col("after")))[0]["letters"]
    chosen = written(slices.join(whole.select("conv_id", F.inline("path")), ["conv_id", "slice"]).select(
        "conv_id", "slice", "first_row", "symbols", "before", F.concat(letters, F.repeat(F.lit("I"), F.col("inserts"))).alias("letters")), "chosen_edits")

    turns_left = F.udf(edited, "array<struct<at int, role string>>", useArrow=False)
    left = chosen.select("conv_id", "slice", "first_row", F.posexplode(turns_left("symbols", "letters", "before")).alias("place", "_t")).select(
        "conv_id", "slice", "place", (F.col("first_row") + F.col("_t.at")).alias("row"), F.col("_t.role").alias("_role"))
    repaired = left.join(rows.select("row", "turn", "role", "text"), "row", "left").select(
        "conv_id", "slice", "place", "row", "turn", F.coalesce("_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))

    count = lambda fault: F.count_if(F.col("fault") == fault).alias(fault)
    faults = rows.groupBy("conv_id").agg(count("blank"), count("duplicate"), count("truncated"))
    gaps = rows.filter("turn is not null").select("conv_id", "turn").distinct().groupBy("conv_id").agg(
        (F.max("turn") - F.min("turn") + 1 - F.count(F.lit(1))).alias("gaps"))
    audit = chosen.groupBy("conv_id").agg(F.array_join(F.transform(
        F.array_sort(F.collect_list(F.struct("slice", "letters"))), lambda x: x["letters"]), "").alias("audit"))
    report = faults.join(gaps, "conv_id", "left").join(whole.drop("path"), "conv_id").join(audit, "conv_id").select(
        "conv_id", F.coalesce("gaps", F.lit(0)).cast("long").alias("gaps"), "blank", "duplicate", "truncated", "illegal", "cost", "audit")
    return report, repaired


def transcript_digests(repaired: DataFrame) -> DataFrame:
    """``conv_id`` and ``sha256`` of each repaired conversation: ``role:text`` of its turns, with line feeds between.

    The turns of a slice are joined first.  The digest then takes slice after
    slice, whatever the length of the conversation.
    """
    line = F.struct("place", F.concat("role", F.lit(":"), "text").alias("line"))
    slices = repaired.groupBy("conv_id", "slice").agg(F.array_join(F.transform(
        F.array_sort(F.collect_list(line)), lambda x: x["line"]), "\n").alias("lines"))

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, so_far = None, None
        for batch in batches:
            out = []
            for conv, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if so_far and conv == now:
                    so_far.update(b"\n" + text.encode())
                    continue
                if so_far:
                    out.append((now, so_far.hexdigest()))
                now, so_far = conv, sha256(text.encode())
            yield pa.RecordBatch.from_arrays([pa.array([o[k] for o in out], t) for k, t in enumerate((pa.int64(), pa.string()))], ["conv_id", "sha256"])
        if so_far:
            yield pa.RecordBatch.from_pydict({"conv_id": pa.array([now], pa.int64()), "sha256": [so_far.hexdigest()]})

    ordered = slices.repartition("conv_id").sortWithinPartitions("conv_id", "slice").select(F.col("conv_id").cast("long"), "lines")
    return ordered.mapInArrow(digest, "conv_id long, sha256 string")
