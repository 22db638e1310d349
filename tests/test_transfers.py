import datetime as dt
from decimal import Decimal

import pytest
from cuadra.sources.schemas import CUENTAS, TRANSFERENCIAS

T0 = dt.datetime(2025, 4, 1, 9, 0, 0)


def make(spark, balances, reqs):
    acc = [(i + 1, n, "Titular", None if b is None else Decimal(b), "Norte", T0, T0, 1)
           for i, (n, b) in enumerate(balances.items())]
    rq = [(f"TXN-{i}", i, o, d, None if m is None else Decimal(m), mode, T0 + dt.timedelta(seconds=i),
           T0 + dt.timedelta(seconds=i))
          for i, (o, d, m, mode) in enumerate(reqs, start=1)]
    return spark.createDataFrame(acc, CUENTAS), spark.createDataFrame(rq, TRANSFERENCIAS)


def test_fold_walks_long_runs_exactly():
    # Long made-up runs for one account: compare the chunked fold with a plain loop.
    import numpy as np
    import pandas as pd
    from cuadra.operators import sequential as sq
    rng = np.random.default_rng(7)
    n = 5000
    kind = rng.choice([sq.CREDIT, sq.DEBIT, sq.DEBIT, sq.PROBE], size=n)
    amt = rng.integers(1, 2000, size=n)
    start = 3000
    pdf = pd.DataFrame({"acct": ["A"] * (n + 1), "kind": np.concatenate(([sq.OPEN], kind)),
                        "amt": np.concatenate(([start], amt)), "rid": [None] + [str(i) for i in range(n)]})
    out = pd.concat(list(sq._fold_partition(iter([pdf.iloc[:2500], pdf.iloc[2500:]]))))
    got = out[out["kind"] >= sq.DEBIT]["accepted"].tolist()
    b, want = start, []
    for k, m in zip(kind.tolist(), amt.tolist()):
        if k == sq.CREDIT:
            b += m
        else:
            ok = b >= m
            want.append(ok)
            if ok and k == sq.DEBIT:
                b -= m
    assert got == want
    assert out[out["kind"] == sq.OPEN]["balance"].tolist() == [b]


def test_slices_that_need_no_walk(monkeypatch):
    """Of a made-up account's slices, those accepted or refused whole are decided by their sums alone."""
    import numpy as np
    import pandas as pd
    from cuadra.operators import sequential as sq
    rng = np.random.default_rng(3)
    kind = rng.choice([sq.CREDIT, sq.DEBIT, sq.DEBIT, sq.DEBIT, sq.PROBE], size=3000)
    amt = np.where(kind == sq.CREDIT, 1, rng.integers(500, 2000, size=3000))
    kind, amt = np.concatenate(([sq.OPEN], kind)), np.concatenate(([600_000], amt))
    cuts = [(kind[k:k + 100], amt[k:k + 100]) for k in range(0, len(kind), 100)]
    sums = pd.DataFrame([sq.slice_summary(*c) for c in cuts], columns=["all_from", "none_below", "net", "credits"])
    slices = sums.assign(acct="A", _slice=range(len(cuts)), kinds=[k for k, _ in cuts], amts=[m for _, m in cuts])
    found = pd.concat(list(sq._decide_slices(iter([slices.iloc[:9], slices.iloc[9:]]))))
    got = np.concatenate([np.full(len(k), a) if s is None else s for (k, _), a, s in zip(cuts, found["_all"], found["_some"])])
    want, balance = [], 0
    for k, m in zip(kind.tolist(), amt.tolist()):
        want.append(k >= sq.DEBIT and balance >= m)
        balance += m if k <= sq.CREDIT else -m if k == sq.DEBIT and want[-1] else 0
    assert got[kind >= sq.DEBIT].tolist() == [w for w, k in zip(want, kind) if k >= sq.DEBIT]
    assert found["_some"].notna().sum() <= 5 < found["_all"].eq(True).sum()
