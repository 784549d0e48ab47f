"""Normalised names, traced purchases, worksheet history and repeat repairs against plain Python.

All ledgers and worksheet rows are made up for the tests, or come from the dataset with odd rows.
"""

import random
import re
import unicodedata
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from folioscope.config import LEDGER_COLUMNS, SHEET_HEADERS
from folioscope.operators.history import merge_row_history, revenue_restatements
from folioscope.operators.normalizing import normalize_ledger, normalize_text
from folioscope.operators.pay import settle_mechanic_pay
from folioscope.operators.repairs import repeat_repairs
from folioscope.operators.tracing import trace_missing_purchases
from folioscope.sources.tables import ledger_core, sheet_rows
from tests.ledgers import CORE_SCHEMA, raw_frame

SHEET_SCHEMA = "export_id long, exported_at timestamp_ntz, fila long, " + ", ".join(f"{h} string" for h in SHEET_HEADERS) + ", NOTAS string"
NAMES = ("cliente", "vehiculo", "mecanico", "descripcion")


def _sorted(rows):
    return sorted(map(tuple, rows), key=repr)


def _blank(text):
    return text is None or not text.strip()


# --- one spelling per name

def _plain(text):
    return "".join(c for c in unicodedata.normalize("NFD", text) if unicodedata.category(c)[0] != "M")


def _normalised(rows):
    """Ledger rows as dictionaries, with tidy text columns."""
    rows = [{k: (re.sub(r"\s+", " ", v).strip() or None) if isinstance(v, str) else v for k, v in r.items()} for r in rows]
    for r in rows:
        if r["folio"] and re.fullmatch("[0-9]+", r["folio"]):
            r["folio"] = r["folio"].lstrip("0") or "0"
        for c in ("movimiento", "concepto"):
            r[c] = r[c] and _plain(r[c]).upper()
    for c in NAMES:
        counts = Counter(r[c] for r in rows if r[c])
        usual = {}
        for spelling, n in sorted(counts.items(), key=lambda x: (-x[1], x[0].encode())):
            usual.setdefault(_plain(spelling).lower(), spelling)
        for r in rows:
            r[c] = r[c] and usual[_plain(r[c]).lower()]
    return rows


def test_normalised_ledgers_equal_plain_python_and_stay_so(spark, data_dir):
    core = ledger_core(spark, f"{data_dir}/odd").repartition(3)
    done = normalize_text(core)
    assert _sorted(done.collect()) == _sorted(r.values() for r in _normalised([r.asDict() for r in core.collect()]))
    assert _sorted(normalize_text(done).collect()) == _sorted(done.collect())


def test_dates_labels_and_folios_are_cleaned(spark):
    cells = [("2024-3-5", date(2024, 3, 5)), ("05/03/2024", date(2024, 3, 5)), ("5-3-2024", date(2024, 3, 5)),
             ("5/3/24", date(2024, 3, 5)), (" 2024-03-05  10:30", date(2024, 3, 5)), ("5/3/24 07:00", date(2024, 3, 5)),
             ("31/4/2024", None), ("5-3-24", None), ("2024/3/5", None), ("5 marzo", None), ("", None), (None, None)]
    raw = raw_frame(spark, [(cell, f"00{i}", "José  Gómez" if i else "jose gomez", "", " ", "venta ", "Refacción", "x", "$1,000")
                            for i, (cell, _) in enumerate(cells)])
    rows = sorted(normalize_ledger(raw).collect(), key=lambda r: int(r["folio"]))
    assert [r["fecha"] for r in rows] == [d for _, d in cells]
    assert {tuple(r)[2:] for r in rows} == {("José Gómez", None, None, "VENTA", "REFACCION", "x", Decimal("1000.00"))}
    assert [r["folio"] for r in rows] == [str(i) for i in range(len(cells))]
    assert normalize_ledger(raw.limit(0)).count() == 0


def test_a_very_common_name_is_split_over_tasks(spark):
    from pyspark.sql import functions as F
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k"}
    before = {k: spark.conf.get(k, None) for k in conf}
    text = {c: F.lit(None).cast("string") for c in ("vehiculo", "mecanico", "movimiento", "concepto")}
    lines = spark.range(0, 40_000, 1, 16).select(
        F.lit(date(2024, 1, 1)).alias("fecha"), F.sha2(F.col("id").cast("string"), 256).alias("folio"),
        F.when(F.col("id") % 5 > 0, "HOT").when(F.col("id") % 10 > 0, "hot").otherwise(F.col("id").cast("string")).alias("cliente"),
        *(v.alias(c) for c, v in text.items()), F.lit("x").alias("descripcion"), F.lit(1).cast("decimal(18,2)").alias("monto"))
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        done = normalize_text(lines)
        assert sum(r["cliente"] == "HOT" for r in done.collect()) == 36_000
        assert "skew=true" in done._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


# --- purchases traced through a queue

def _label(row, concept, movement):
    return (row["concepto"] or "").upper() == concept and (row["movimiento"] or "").upper() == movement


def _traced(rows):
    sides = {side: defaultdict(list) for side in ("VENTA", "COMPRA")}
    for r in rows:
        for side, found in sides.items():
            if _label(r, "REFACCION", side) and r["folio"] is not None and not _blank(r["descripcion"]):
                found[r["folio"], r["descripcion"]].append(r)
    total = lambda lines: sum(a) if (a := [r["monto"] for r in lines if r["monto"] is not None]) else None
    first = lambda lines: min((r["fecha"] for r in lines if r["fecha"]), default=None)
    alone = {side: [(first(v), k[0], k[1], total(v)) for k, v in sides[side].items() if k not in sides[other]]
             for side, other in (("VENTA", "COMPRA"), ("COMPRA", "VENTA"))}
    stock, out = defaultdict(list), []
    for unit in sorted(u for u in alone["COMPRA"] if u[0]):
        stock[unit[2]].append(unit)
    for day, folio, item, amount in sorted(alone["VENTA"], key=lambda s: (s[0] or date.max, s[1])):
        unit = stock[item].pop(0) if day and stock[item] and stock[item][0][0] <= day else None
        out.append((folio, item, day, amount, *((unit[1], unit[0], unit[3]) if unit else (None,) * 3)))
    return out


def _random_ledger(spark, seed, n, items):
    rng = random.Random(seed)
    day = lambda: rng.choice([None] + [date(2024, 1, 1) + timedelta(rng.randrange(60)) for _ in range(20)])
    rows = [(day(), rng.choice([None, *map(str, range(n // 2))]), "c", "v", "m", rng.choice(["VENTA", "compra"]), "REFACCION",
             rng.choice(items), rng.choice([None, Decimal("2.50"), Decimal("-1.00")])) for _ in range(n)]
    return spark.createDataFrame(rows, CORE_SCHEMA)


@pytest.mark.parametrize("items", [["common"], ["a", "A", " ", None, "b", *["common"] * 5]])
def test_traced_purchases_equal_a_plain_queue(spark, items):
    served = Counter()
    for seed in range(4):
        core = _random_ledger(spark, seed, 400, items).repartition(5)
        want = _traced([r.asDict() for r in core.collect()])
        assert _sorted(trace_missing_purchases(core).collect()) == _sorted(want)
        served.update(w[4] is not None for w in want if w[2])
    assert len(served) == 2  # some dated sales found a purchase, some did not


def test_traced_purchases_of_odd_rows(spark, data_dir):
    core = ledger_core(spark, f"{data_dir}/odd")
    assert _sorted(trace_missing_purchases(core).collect()) == _sorted(_traced([r.asDict() for r in core.collect()]))
    assert trace_missing_purchases(core.limit(0)).count() == 0


# --- the worksheet at earlier times

def _exports(spark, seed=1):
    rng, rows = random.Random(seed), []
    for export in range(1, 13):
        at = datetime(2024, 1, 10) + timedelta(days=11 * (export // 2) + (export in (5, 9)))  # some exports share their time
        for fila in rng.sample(range(20), 9):
            row = (export, at, fila, rng.choice(["2024-01-05", "2024-02-05", ""]), rng.choice("12"), "c", "v", "m", rng.choice(["VENTA", "venta"]),
                   rng.choice(["REFACCION", "otro"]), "x", rng.choice(["1.00", "$2.00", "?"]), rng.choice("ab"))
            rows += [row] * rng.choice([1, 1, 2])
    return spark.createDataFrame(rows, SHEET_SCHEMA)


def _by_fila(rows):
    found = defaultdict(dict)
    for r in rows:
        found[r["fila"]][r["exported_at"], r["export_id"]] = tuple(r[h] for h in SHEET_HEADERS)
    return {f: sorted(v.items()) for f, v in found.items()}


def _history(rows):
    out = []
    for fila, texts in _by_fila(rows).items():
        begun = [t for i, t in enumerate(texts) if not i or t[1] != texts[i - 1][1]]
        for i, ((at, export), text) in enumerate(begun):
            changed = [] if not i else sorted(c for c, a, b in zip(LEDGER_COLUMNS, text, begun[i - 1][1]) if a != b)
            out.append((fila, i + 1, export, at, begun[i + 1][0][0] if i + 1 < len(begun) else None, changed, *text))
    return out


def test_row_history_is_the_same_all_at_once_and_export_by_export(spark, data_dir):
    exports = _exports(spark)
    want = _sorted(_history(exports.collect()))
    assert _sorted(merge_row_history(None, exports).collect()) == want
    history = None
    for ids in [(1,), (2,), (3, 4, 5), (4,), (6, 7), (8, 9, 10, 11), (12,), (12,), (2,)]:  # some come twice
        history = merge_row_history(history, exports.filter(exports.export_id.isin(*ids))).checkpoint()
    assert _sorted(history.collect()) == want
    odd = sheet_rows(spark, f"{data_dir}/odd")
    assert _sorted(merge_row_history(None, odd).collect()) == _sorted(_history(odd.collect()))


def _restated(rows, typed):
    """Revenue by month at the end of each month of exports, from a copy of the worksheet as of then."""
    filas, out, before = _by_fila(rows), [], {}
    for as_of in sorted({r["exported_at"].date().replace(day=1) for r in rows}):
        now = {m: [0, Decimal(0)] for m in before}
        for texts in filas.values():
            upto = [text for (at, _), text in texts if at.date().replace(day=1) <= as_of]
            if upto and (found := typed.get((upto[-1][0], upto[-1][8]))) and found[0] and upto[-1][5].upper() == "VENTA" and (
                    upto[-1][6].upper() in ("REFACCION", "MANO DE OBRA")):
                month = now.setdefault(found[0].replace(day=1), [0, Decimal(0)])
                month[0] += 1
                month[1] += found[1] or 0
        out += [(as_of, m, n, revenue, revenue - before.get(m, 0)) for m, (n, revenue) in now.items()]
        before = {m: revenue for m, (_, revenue) in now.items()}
    return out


def _settled(rows, amounts):
    """Mechanics' pay at the end of each month of exports, from a copy of the worksheet as of then."""
    filas, out, earned, known = _by_fila(rows), [], {}, set()
    for as_of in sorted({r["exported_at"].date().replace(day=1) for r in rows}):
        orders = defaultdict(list)
        for texts in filas.values():
            upto = [text for (at, _), text in texts if at.date().replace(day=1) <= as_of]
            if upto and not _blank(upto[-1][1]):
                orders[upto[-1][1]].append(upto[-1])
        now, new = dict.fromkeys(earned, Decimal(0)), Counter()
        for folio, lines in orders.items():
            who = max(text[4].strip().upper() for text in lines)
            pay = Decimal("0.3") * sum(amounts[t[8]] or 0 for t in lines if (t[5].upper(), t[6].upper()) == ("VENTA", "MANO DE OBRA"))
            now[who] = now.get(who, 0) + pay
            new[who] += 0 if folio in known else pay
        for who, total in now.items():
            paid = earned.get(who, Decimal(0))
            out.append((as_of, who, total, paid, total - paid, new[who], total - paid - new[who]))
        earned, known = now, set(orders)
    return out


@pytest.mark.parametrize("name", ["made up", "odd"])
def test_settled_pay_equals_a_copy_per_month(spark, data_dir, name):
    from pyspark.sql import functions as F

    from folioscope.functions.amounts import clean_amount
    exports = sheet_rows(spark, f"{data_dir}/odd")
    if name == "made up":  # orders that move between mechanics, vanish and come back
        pick = lambda *values: F.element_at(F.array(*map(F.lit, values)), F.pmod(F.xxhash64("export_id", "fila", F.lit(values[0])), F.lit(len(values))).cast("int") + 1)
        exports = _exports(spark, 3).withColumns({"FOLIO": pick("1", "2", "3", " "), "MECANICO": pick("luis ", "LUIS", "ana", "", "zoe"),
                                                 "CONCEPTO": pick("mano de obra", "MANO DE OBRA", "REFACCION")})
    amounts = {r["MONTO"]: r["m"] for r in exports.select("MONTO", clean_amount("MONTO").alias("m")).distinct().collect()}
    number = lambda rows: sorted((r[0], r[1], *[round(float(v), 4) + 0.0 for v in r[2:]]) for r in rows)
    assert number(settle_mechanic_pay(exports).collect()) == number(_settled(exports.collect(), amounts))
    assert settle_mechanic_pay(exports.limit(0)).count() == 0


# --- repairs done again

def _repeats(rows):
    orders, repairs = defaultdict(list), defaultdict(list)
    for r in rows:
        if not _blank(r["folio"]) and r["folio"] != "MOSTRADOR":
            orders[r["folio"]].append(r)
            if _label(r, "MANO DE OBRA", "VENTA") and not _blank(r["descripcion"]) and r["fecha"]:
                repairs[r["folio"], r["descripcion"]].append(r["fecha"])
    most = lambda folio, c: max((r[c] for r in orders[folio] if r[c] is not None), default=None)
    done = defaultdict(list)
    for (folio, item), days in repairs.items():
        if not _blank(most(folio, "cliente")) and not _blank(most(folio, "vehiculo")):
            done[most(folio, "cliente"), most(folio, "vehiculo"), item].append((min(days), folio))
    out = []
    for (who, car, item), work in done.items():
        for day, folio in work:
            later = [w for w in work if 1 <= (w[0] - day).days <= 90]
            if later:
                again = min(later)
                out.append((folio, item, who, car, most(folio, "mecanico"), day, again[1], most(again[1], "mecanico"), again[0], (again[0] - day).days))
    return out


def test_repeat_repairs_equal_brute_force(spark, data_dir):
    rng = random.Random(9)
    day = lambda: rng.choice([None] + [date(2024, 1, 1) + timedelta(5 * rng.randrange(80)) for _ in range(15)])
    rows = [(day(), rng.choice([None, "", "MOSTRADOR", *map(str, range(120))]), "ana" if i % 9 else " ", rng.choice(["v", "v", "w", None]),
             rng.choice("mn"), "venta", rng.choice(["MANO DE OBRA", "REFACCION"]), rng.choice(["freno", "Freno", ""]), None) for i in range(500)]
    for core in (spark.createDataFrame(rows, CORE_SCHEMA), ledger_core(spark, f"{data_dir}/odd")):
        want = _repeats([r.asDict() for r in core.collect()])
        assert want and _sorted(repeat_repairs(core).collect()) == _sorted(want)
        assert _sorted(repeat_repairs(core.unionByName(core)).collect()) == _sorted(want)
