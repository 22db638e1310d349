"""Order-dependent acceptance of debits against running balances.

A debit is accepted when the account's balance at that moment covers it; a
rejected debit uses no funds, so a running sum is not enough (from 100,
debits of 80, 50 and 20 give accept, reject, accept).

``fold_accounts`` shuffles events by account, sorts each account's events in
their serial order and streams them through a small per-account fold in
Arrow batches.  ``fold_slices`` does the same for accounts with very many
events: slices of them are summed up in parallel, and the account's own pass
goes over the slices, of which only those near the end of its funds need a
walk.

``serial_fixed_point`` gives exact serial results when credits of a batch can
fund later debits: it repeats the fold with the credits accepted in the
previous round until no decision changes.  A decision depends only on earlier
requests, so round ``r`` settles at least the first ``r`` requests and the
fixed point is the serial result.  Each round writes the decisions that it
changes, which cuts the lineage and lets a lost executor recompute one round
only.  Accounts and decisions grow with the batch, so they are joined by
shuffling both sides (the hint ``merge``) and never go through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cuadra.operators.ranking import number_rows

OPEN, CREDIT, DEBIT, PROBE = -1, 0, 1, 2
#: Events of a slice; accounts with more of them in a batch are folded by slices.
SLICE = 50_000

FOLD_OUT = T.StructType([
    T.StructField("acct", T.StringType()),
    T.StructField("rid", T.StringType()),
    T.StructField("kind", T.IntegerType()),
    T.StructField("accepted", T.BooleanType()),
    T.StructField("balance", T.LongType()),
])


def _fold_partition(batches: Iterator[pd.DataFrame], keep: Sequence[str] = ()) -> Iterator[pd.DataFrame]:
    cur = None
    bal = 0
    for pdf in batches:
        n = len(pdf)
        if n == 0:
            continue
        acct = pdf["acct"].to_numpy(dtype=object)
        kind = pdf["kind"].to_numpy(dtype=np.int64)
        amt = pdf["amt"].to_numpy(dtype=np.int64)
        rid = pdf["rid"].to_numpy(dtype=object)
        accepted = np.zeros(n, dtype=bool)
        out_acct, out_bal = [], []
        cuts = np.flatnonzero(acct[1:] != acct[:-1]) + 1
        starts = np.concatenate(([0], cuts))
        ends = np.concatenate((cuts, [n]))
        for s, e in zip(starts.tolist(), ends.tolist()):
            a = acct[s]
            if a != cur:
                if cur is not None:
                    out_acct.append(cur)
                    out_bal.append(bal)
                cur, bal = a, 0
            k = kind[s:e]
            m = amt[s:e]
            delta = np.where(k <= CREDIT, m, np.where(k == DEBIT, -m, 0))
            before = bal + np.cumsum(delta) - delta
            checked = k >= DEBIT
            fits = before >= m
            bad = np.flatnonzero(checked & ~fits)
            if bad.size == 0:
                accepted[s:e] = checked
                bal = int(before[-1] + delta[-1])
                continue
            i0 = int(bad[0])
            accepted[s:s + i0] = checked[:i0]
            bal = _walk(k[i0:], m[i0:], int(before[i0]), accepted, s + i0)
        ev = kind >= DEBIT
        out = pd.DataFrame({"acct": acct[ev], "rid": rid[ev], "kind": kind[ev].astype("int32"),
                            "accepted": accepted[ev], "balance": np.zeros(int(ev.sum()), dtype=np.int64)})
        for c in keep:
            out[c] = pdf[c].to_numpy()[ev]
        yield out
        if out_acct:
            yield _open_rows(out_acct, out_bal, keep)
    if cur is not None:
        yield _open_rows([cur], [bal], keep)


def _open_rows(accts: list, bals: list, keep: Sequence[str]) -> pd.DataFrame:
    out = pd.DataFrame({"acct": accts, "rid": [None] * len(accts), "kind": np.full(len(accts), OPEN, dtype="int32"),
                        "accepted": np.zeros(len(accts), dtype=bool), "balance": np.array(bals, dtype=np.int64)})
    for c in keep:
        out[c] = None
    return out


CHUNK = 1024


def _walk(k: np.ndarray, m: np.ndarray, b: int, accepted: np.ndarray, at: int) -> int:
    """Fold events from a debit that did not fit; returns the final balance.

    Events go in chunks: a chunk whose debits all fit is accepted in one
    vectorised step, and only chunks holding a failing debit are walked one
    event at a time.
    """
    for lo in range(0, len(k), CHUNK):
        kc, mc = k[lo:lo + CHUNK], m[lo:lo + CHUNK]
        if lo > 0:
            delta = np.where(kc <= CREDIT, mc, np.where(kc == DEBIT, -mc, 0))
            before = b + np.cumsum(delta) - delta
            checked = kc >= DEBIT
            if not np.any(checked & (before < mc)):
                accepted[at + lo:at + lo + len(kc)] = checked
                b = int(before[-1] + delta[-1])
                continue
        for j, (kk, mm) in enumerate(zip(kc.tolist(), mc.tolist())):
            if kk <= CREDIT:
                b += mm
            elif b >= mm:
                accepted[at + lo + j] = True
                if kk == DEBIT:
                    b -= mm
    return b


def fold_accounts(events: DataFrame, order: Sequence[Column | str], keep: Sequence[str] = ()) -> DataFrame:
    """Run the ordered balance fold.

    ``events`` has ``acct`` (string), ``kind`` (OPEN: starting balance,
    CREDIT, DEBIT: applied when it fits, PROBE: only checked), ``amt``
    (cents, bigint), ``rid`` (string id of the request) and the ``order``
    columns.  OPEN rows must sort first in their account.  The output holds
    one row per DEBIT or PROBE with ``accepted`` and one OPEN row per account
    carrying its final ``balance``.  Columns named in ``keep`` are passed
    through on the DEBIT and PROBE rows (null on OPEN rows).
    """
    cols = ["acct", "kind", "amt", "rid"] + [c for c in keep if c not in ("acct", "kind", "amt", "rid")]
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    # dealt out by a hash of its own: Spark leaves out an exchange by account where a union's parts have one already,
    # and adaptive execution, which sees no grouping here, then merges the partitions of each part in another way
    prepared = (events.repartition(F.xxhash64("acct"))
                .sortWithinPartitions(F.col("acct"), *order_cols)
                .select(*cols))
    schema = T.StructType(FOLD_OUT.fields + [events.schema[c] for c in keep])
    keep = tuple(keep)
    return prepared.mapInPandas(lambda it: _fold_partition(it, keep), schema)


def slice_summary(kind: np.ndarray, amt: np.ndarray) -> tuple[int, int, int, int]:
    """What a slice does to any balance before it: ``all_from``, ``none_below``, ``net`` and ``credits``.

    From ``all_from`` on all its debits and probes fit, and the balance changes
    by ``net``; below ``none_below`` none does, and only ``credits`` come in.
    """
    plus, minus = np.where(kind <= CREDIT, amt, 0), np.where(kind == DEBIT, amt, 0)
    credits, net = np.cumsum(plus), np.cumsum(plus - minus)
    asked = kind >= DEBIT
    need = amt[asked]
    largest = np.iinfo(np.int64).max
    return (int((need - (net + minus)[asked]).max(initial=-largest)), int((need - credits[asked]).min(initial=largest)), int(net[-1]), int(credits[-1]))


def _decide_slices(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Whether all events of each slice are accepted, or none, or which: slices come by account, in order."""
    now, balance = None, 0
    for pdf in batches:
        out = []
        for acct, part, kinds, amts, (all_from, none_below, net, credits) in zip(
                pdf["acct"], pdf["_slice"], pdf["kinds"], pdf["amts"], pdf[["all_from", "none_below", "net", "credits"]].to_numpy().tolist()):
            if acct != now:
                now, balance = acct, 0
            if balance >= all_from or balance < none_below:
                out.append((acct, part, balance >= all_from, None))
                balance += net if balance >= all_from else credits
            else:
                accepted = np.zeros(len(kinds), dtype=bool)
                balance = _walk(np.asarray(kinds), np.asarray(amts), balance, accepted, 0)
                out.append((acct, part, None, accepted))
        yield pd.DataFrame(out, columns=["acct", "_slice", "_all", "_some"])


def fold_slices(events: DataFrame, order: Sequence[Column | str], keep: Sequence[str] = ()) -> DataFrame:
    """``fold_accounts`` for accounts with very many events, without their closing balances.

    The events are sorted over ranges, so those of one account lie in many
    tasks, and are cut into slices of at most ``SLICE``.  An account's own pass
    reads only kinds and amounts, and looks at them only in slices that are
    neither accepted nor refused whole.
    """
    rows = number_rows(events.select("*", F.spark_partition_id().alias("_read")), ["acct", *order, "_read"], "_row").withColumn(
        "_slice", F.floor(F.col("_row") / SLICE))
    e = F.array_sort(F.collect_list(F.struct("_row", "kind", "amt")))
    slices = rows.groupBy("acct", "_slice").agg(F.min("_row").alias("_first"), e.alias("_e")).select(
        "acct", "_slice", "_first", F.col("_e.kind").alias("kinds"), F.col("_e.amt").alias("amts"))

    @F.pandas_udf("all_from long, none_below long, net long, credits long")
    def summary(kinds: pd.Series, amts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([slice_summary(np.asarray(k), np.asarray(a)) for k, a in zip(kinds, amts)],
                            columns=["all_from", "none_below", "net", "credits"])

    summed = slices.withColumn("_s", summary("kinds", "amts")).select("acct", "_slice", "kinds", "amts", "_s.*")
    decided = summed.repartition("acct").sortWithinPartitions("acct", "_slice").mapInPandas(
        _decide_slices, "acct string, _slice long, _all boolean, _some array<boolean>")
    firsts = rows.groupBy("acct", "_slice").agg(F.min("_row").alias("_first"))
    place = (F.col("_row") - F.col("_first")).cast("int")
    return rows.filter(F.col("kind") >= DEBIT).join(firsts.join(decided, ["acct", "_slice"]), ["acct", "_slice"]).select(
        "acct", "rid", "kind", F.coalesce("_all", F.get("_some", place)).alias("accepted"), F.lit(0).cast("long").alias("balance"),
        *keep)


def busy_accounts(accounts: DataFrame) -> DataFrame | None:
    """Those that stand in ``acct`` more than ``SLICE`` times; None if there are none."""
    busy = accounts.groupBy("acct").count().filter(F.col("count") > SLICE).select("acct")
    return None if busy.isEmpty() else busy


def fold(events: DataFrame, order: Sequence[Column | str], keep: Sequence[str], busy: DataFrame | None) -> DataFrame:
    """The decision on each debit and probe; ``busy`` names the accounts to fold by slices."""
    if busy is None:
        return fold_accounts(events, order, keep).filter(F.col("kind") >= DEBIT)
    return fold_accounts(events.join(busy, "acct", "left_anti"), order, keep).filter(F.col("kind") >= DEBIT).unionByName(
        fold_slices(events.join(busy, "acct", "left_semi"), order, keep))


def serial_fixed_point(candidates: DataFrame, accounts: DataFrame, workdir: str,
                       max_rounds: int | None = None) -> tuple[DataFrame, DataFrame, int]:
    """Exact serial acceptance of transfers whose credits may fund later debits.

    ``candidates``: ``rid`` string, ``ord`` bigint (serial order, unique),
    ``origin``, ``dest`` (strings), ``amt`` cents, ``moves`` (an accepted
    request moves money; false for a check-only request).  Every origin must
    be an account.  ``accounts``: ``acct``, ``amt`` (starting cents).

    Round 1 folds every debit with no credits.  A decision that changes also
    changes the credits of its destination, so each later round folds only
    the accounts whose incoming credits changed in the round before, and
    writes only the decisions that it turns over.  Once there are none, the
    decisions are those of serial order.

    Returns ``(decisions, balances, rounds)``: ``rid, accepted`` per
    candidate, ``acct, balance`` per account after the whole batch, and the
    number of fold rounds.  ``max_rounds`` (None: until the fixed point,
    reached in at most one round per candidate plus one) raises when hit.
    """
    spark = candidates.sparkSession
    columns = ["rid", "ord", "origin", "dest", "amt", "moves"]
    moving = F.col("moves") & (F.col("origin") != F.col("dest"))
    order = [F.col("ord").asc_nulls_first(), F.col("_k")]

    def save(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{workdir}/{name}")
        return spark.read.schema(df.schema).parquet(f"{workdir}/{name}")

    def side(acct: str, kind: Column, k: int) -> Column:
        return F.struct(F.col(acct).alias("acct"), kind.alias("kind"), F.lit(k).alias("_k"))

    def events(requests: DataFrame, touched: DataFrame | None) -> DataFrame:
        """Starting balances, debits and accepted credits of the accounts in ``touched``, or of all origins."""
        debit = side("origin", F.when(moving, F.lit(DEBIT)).otherwise(F.lit(PROBE)), 1)
        credit = F.when(F.col("accepted") & moving, side("dest", F.lit(CREDIT), 0))
        legs = requests.select(*columns, "accepted", F.inline(F.array_compact(F.array(debit, credit))))
        opens = book.select(*[F.lit(None).cast(first.schema[c].dataType).alias(c) for c in columns if c != "amt"], "amt",
                            F.lit(None).cast("boolean").alias("accepted"), "acct", F.lit(OPEN).alias("kind"), F.lit(-1).alias("_k"))
        both = opens.unionByName(legs)
        return both.join((origins if touched is None else touched).hint("merge"), "acct", "left_semi")

    book = save(accounts.select("acct", "amt"), "accounts")
    first = save(candidates.select(*columns), "candidates")
    origins = first.select(F.col("origin").alias("acct")).distinct()
    busy = busy_accounts(first.select(F.explode(F.array("origin", "dest")).alias("acct")))
    folded = fold(events(first.withColumn("accepted", F.lit(False)), None), order, columns[1:], busy)
    start = save(folded.select(*columns, "accepted"), "round_0001")
    # what a round turns over; the first one starts from no decision at all
    turned, now, rounds = start.filter("accepted"), start, 1
    while not turned.isEmpty():
        rounds += 1
        if max_rounds is not None and rounds > max_rounds:
            raise RuntimeError(f"no fixed point after {max_rounds} rounds")
        touched = turned.filter(moving).select(F.col("dest").alias("acct")).distinct()
        again = fold(events(now, touched).withColumnRenamed("accepted", "_prev"), order, ["dest", "moves", "origin", "_prev"], busy)
        turned = save(again.filter(F.col("accepted") != F.col("_prev")).select("rid", "dest", "moves", "origin"), f"turned/round={rounds}")
        odd = spark.read.parquet(f"{workdir}/turned").groupBy("rid").agg((F.count(F.lit(1)) % 2 == 1).alias("_odd"))
        now = start.join(odd.hint("merge"), "rid", "left").select(*columns, (F.col("accepted") != F.coalesce("_odd", F.lit(False))).alias("accepted"))
    moved = now.filter(F.col("accepted") & moving).select(F.inline(F.array(
        F.struct(F.col("origin").alias("acct"), (-F.col("amt")).alias("_d")), F.struct(F.col("dest").alias("acct"), F.col("amt").alias("_d")))))
    balances = book.join(moved.groupBy("acct").agg(F.sum("_d").alias("_d")).hint("merge"), "acct", "left").select(
        "acct", (F.col("amt") + F.coalesce(F.col("_d"), F.lit(0))).alias("balance"))
    return now.select("rid", "accepted"), balances, rounds


def single_pass(candidates: DataFrame, accounts: DataFrame, order: Sequence[str]) -> DataFrame:
    """One fold of debits only (credits of the batch clear later): ``rid, accepted`` per candidate.

    ``candidates``: ``rid``, ``origin``, ``amt`` and the ``order`` columns.
    """
    opens = accounts.select(F.col("acct"), F.lit(OPEN).alias("kind"), F.col("amt"),
                            F.lit(None).cast("string").alias("rid"),
                            *[F.lit(None).cast(candidates.schema[c].dataType).alias(c) for c in order])
    debits = candidates.select(F.col("origin").alias("acct"), F.lit(DEBIT).alias("kind"), "amt", "rid", *order)
    ordered = [F.col(c).asc_nulls_first() for c in order]
    return fold(opens.unionByName(debits), ordered, (), busy_accounts(debits.select("acct"))).select("rid", "accepted")
