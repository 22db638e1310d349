"""Plain-Python serial models of the settlement jobs, one request at a time, for checking the Spark jobs."""

from __future__ import annotations

from decimal import Decimal


def load(spark, base_dir):
    from cuadra.sources.tables import read_table
    acc = [r.asDict() for r in read_table(spark, base_dir, "cuentas").distinct().collect()]
    req = [r.asDict() for r in read_table(spark, base_dir, "transferencias").distinct().collect()]
    return acc, req


def post(accounts, requests, modes=("2PC", "SAGA"), skip=frozenset()):
    book = {a["numero_cuenta"]: dict(a) for a in accounts if a["saldo"] is not None}
    out = {}
    touched = {}
    for r in sorted(requests, key=lambda r: r["seq"]):
        if r["modo"] not in modes or r["txn_id"] in skip:
            continue
        m = r["monto"]
        o, d = r["cuenta_origen"], r["cuenta_destino"]
        if m is None or m <= 0:
            out[r["txn_id"]] = (r["seq"], "ABORTADA", "monto_invalido")
        elif o not in book:
            out[r["txn_id"]] = (r["seq"], "ABORTADA", "cuenta_origen_inexistente")
        elif d not in book:
            out[r["txn_id"]] = (r["seq"], "ABORTADA", "cuenta_destino_inexistente")
        elif book[o]["saldo"] < m:
            out[r["txn_id"]] = (r["seq"], "ABORTADA", "saldo_insuficiente")
        else:
            book[o]["saldo"] -= m
            book[d]["saldo"] += m
            book[o]["version"] += 1
            book[d]["version"] += 1
            touched.setdefault(o, set()).add(r["txn_id"])
            touched.setdefault(d, set()).add(r["txn_id"])
            out[r["txn_id"]] = (r["seq"], "CONFIRMADA", None)
    final = {k: (book[k]["saldo"], book[k]["version"], len(v)) for k, v in touched.items()}
    return out, final, book


def debit_votes(accounts, requests):
    book = {a["numero_cuenta"]: a["saldo"] for a in accounts if a["saldo"] is not None}
    used = {}
    votes = {}
    for r in sorted(requests, key=lambda r: r["seq"]):
        m, o = r["monto"], r["cuenta_origen"]
        ok = m is not None and m > 0 and o in book and book[o] - used.get(o, Decimal(0)) >= m
        if ok:
            used[o] = used.get(o, Decimal(0)) + m
        votes[r["txn_id"]] = (r["seq"], ok)
    return votes


def saga(accounts, requests):
    book = {a["numero_cuenta"]: dict(a) for a in accounts if a["saldo"] is not None}
    out = {}
    for r in sorted(requests, key=lambda r: r["seq"]):
        if r["modo"] != "SAGA":
            continue
        m, o, d = r["monto"], r["cuenta_origen"], r["cuenta_destino"]
        if m is None or m <= 0 or o not in book or book[o]["saldo"] < m:
            out[r["txn_id"]] = ("FALLIDA", 1)
        elif d not in book:
            out[r["txn_id"]] = ("COMPENSADA", 2)
        else:
            book[d]["saldo"] += m
            book[o]["saldo"] -= m
            book[o]["version"] += 1
            out[r["txn_id"]] = ("COMPLETADA", 3)
    return out, book


def _steps(pasos):
    st = {}
    for p in pasos:
        st.setdefault(p["orden_id"], {}).setdefault(p["numero_paso"], set()).add(p["estado"])
    return st


def compensate(accounts, ordenes, pasos):
    book = {a["numero_cuenta"]: dict(a) for a in accounts if a["saldo"] is not None}
    st = _steps(pasos)
    out = {}
    todo = sorted((o for o in ordenes if o["estado"] == "COMPENSANDO"),
                  key=lambda o: (o["timestamp_inicio"], o["orden_id"]))
    for o in todo:
        s = st.get(o["orden_id"], {})
        failed = [n for n, v in sorted(s.items()) if "FALLIDO" in v]
        if not failed:
            out[o["orden_id"]] = ("COMPENSANDO", 0)
            continue
        f = failed[0]
        undo2 = f > 2 and "EJECUTADO" in s.get(2, set())
        undo1 = f > 1 and "EJECUTADO" in s.get(1, set())
        d = o["datos"]
        if undo2:
            dest = None if d is None else d["cuenta_destino"]
            m = None if d is None else d["monto"]
            if d is None or m is None or dest is None or dest not in book or book[dest]["saldo"] < m:
                out[o["orden_id"]] = ("COMPENSANDO", 0)
                continue
            book[dest]["saldo"] -= m
        if undo1 and d is not None and d["cuenta_origen"] in book:
            book[d["cuenta_origen"]]["version"] -= 1
        out[o["orden_id"]] = ("COMPENSADA", int(undo1) + int(undo2))
    return out, book


def resume(accounts, ordenes, pasos):
    book = {a["numero_cuenta"]: dict(a) for a in accounts if a["saldo"] is not None}
    st = _steps(pasos)
    out = {}
    todo = sorted((o for o in ordenes if o["estado"] == "EN PROGRESO"),
                  key=lambda o: (o["timestamp_inicio"], o["orden_id"]))
    for o in todo:
        s = st.get(o["orden_id"], {})
        if not ("EJECUTADO" in s.get(1, set()) and "EJECUTADO" in s.get(2, set()) and "PENDIENTE" in s.get(3, set())):
            out[o["orden_id"]] = (o["estado"], o["paso_actual"])
            continue
        d = o["datos"]
        ok = (d is not None and d["monto"] is not None and d["cuenta_origen"] is not None
              and d["cuenta_destino"] is not None and d["db_destino"] is not None and d["cuenta_origen"] in book
              and book[d["cuenta_origen"]]["saldo"] >= d["monto"])
        if ok:
            book[d["cuenta_origen"]]["saldo"] -= d["monto"]
            out[o["orden_id"]] = ("COMPLETADA", 3)
            continue
        rev = (d is not None and d["monto"] is not None and d["cuenta_destino"] is not None
               and d["cuenta_destino"] in book and book[d["cuenta_destino"]]["saldo"] >= d["monto"])
        if rev:
            book[d["cuenta_destino"]]["saldo"] -= d["monto"]
            if d["cuenta_origen"] in book:
                book[d["cuenta_origen"]]["version"] -= 1
            out[o["orden_id"]] = ("COMPENSADA", 3)
        else:
            out[o["orden_id"]] = ("COMPENSANDO", 3)
    return out, book


def fulfil(productos, pedidos, detalle):
    stock = {p["producto_id"]: p["stock"] for p in productos}
    known = set(stock)
    todo = sorted({o["pedido_id"] for o in pedidos
                   if o["estado"] is not None and o["estado"].strip().lower() == "procesando"})
    lines = {}
    for d in detalle:
        lines.setdefault(d["pedido_id"], []).append(d)
    out = {}
    for oid in todo:
        ls = lines.get(oid, [])
        ok = bool(ls) and all(d["cantidad"] is not None and d["cantidad"] > 0 and d["precio_unitario"] is not None
                              and d["producto_id"] in known and stock[d["producto_id"]] is not None for d in ls)
        if ok:
            need = {}
            for d in ls:
                need[d["producto_id"]] = need.get(d["producto_id"], 0) + d["cantidad"]
            ok = all(q <= stock[p] for p, q in need.items())
        if ok:
            for p, q in need.items():
                stock[p] -= q
            out[oid] = (True, sum(d["cantidad"] * d["precio_unitario"] for d in ls))
        else:
            out[oid] = (False, None)
    return out, stock
