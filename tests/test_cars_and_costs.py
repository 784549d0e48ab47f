"""Service reminders, service books, recovered folios and estimated costs against plain Python.

Ledgers are made up for the tests, or come from the dataset with odd rows.
"""

import random
from collections import defaultdict
from datetime import date, timedelta
from decimal import Decimal

import pytest

from folioscope.operators.cars import recover_folios, service_reminders, vehicle_service_book
from folioscope.operators.costs import estimate_missing_costs
from folioscope.operators.items import item_reconciliation, sold_not_purchased
from folioscope.operators.normalizing import normalize_text
from folioscope.operators.positions import lower_medians
from folioscope.operators.summary import order_summary
from folioscope.sources.tables import ledger_core
from tests.ledgers import CORE_SCHEMA


def _made_up(spark):
    rng = random.Random(11)
    some = lambda *values: rng.choice(values)
    rows = []
    for _ in range(700):
        folio = some(None, None, "MOSTRADOR", *map(str, range(90)))
        car = int(folio) % 7 if folio and folio.isdigit() else rng.randrange(7)
        rows.append((some(None, *[date(2024, 1, 1) + timedelta(rng.randrange(150)) for _ in range(12)]), folio, some(None, *[f"c{car % 3}"] * 9),
                     some(None, *[f"v{car}"] * 9), some("m", "n"), some("VENTA", "COMPRA"), some("REFACCION", "MANO DE OBRA"),
                     some(None, "a", "b", "c", "d"), some(None, Decimal("10.00"), Decimal("25.50"), Decimal("-3.00"))))
    return spark.createDataFrame(rows, CORE_SCHEMA)


@pytest.fixture(scope="module", params=["made up", "odd"])
def ledger(spark, data_dir, request):
    found = _made_up(spark) if request.param == "made up" else normalize_text(ledger_core(spark, f"{data_dir}/odd"))
    return found.checkpoint()


def _sorted(rows):
    return sorted(map(tuple, rows), key=repr)


def _lower_median(values):
    return sorted(values)[(len(values) - 1) // 2]


def _is(r, movement, concept):
    return (r["movimiento"], r["concepto"]) == (movement, concept)


def test_service_reminders(ledger):
    orders, days, gaps = {}, defaultdict(set), defaultdict(list)
    for r in ledger.collect():
        key = (r["cliente"], r["vehiculo"], r["descripcion"])
        if _is(r, "VENTA", "MANO DE OBRA") and None not in (*key, r["folio"], r["fecha"]):
            orders[r["folio"], key] = min(r["fecha"], orders.get((r["folio"], key), date.max))
    for (_, key), day in orders.items():
        days[key].add(day)
    for key, found in days.items():
        found = sorted(found)
        gaps[key[2]] += [(b - a).days for a, b in zip(found, found[1:])]
    want = [(*key, len(found), max(found), usual := _lower_median(gaps[key[2]]), max(found) + timedelta(usual))
            for key, found in days.items() if gaps[key[2]]]
    assert want and _sorted(service_reminders(ledger).collect()) == _sorted(want)
    assert service_reminders(ledger.limit(0)).count() == 0


def test_service_books_hold_every_visit_once(ledger):
    lines, books = defaultdict(list), defaultdict(list)
    for r in ledger.collect():
        lines[r["folio"]].append(r)
    named = lambda folio, concept: sorted({r["descripcion"] for r in lines[folio] if _is(r, "VENTA", concept)} - {None})
    for o in order_summary(ledger).collect():
        if None not in (o["folio"], o["cliente"], o["vehiculo"]) and o["folio"] != "MOSTRADOR":
            books[o["cliente"], o["vehiculo"]].append((
                o["folio"], o["fecha_inicio"], o["fecha_fin"], o["mecanico"], o["total_venta"], named(o["folio"], "MANO DE OBRA"), named(o["folio"], "REFACCION")))
    got = {(r["cliente"], r["vehiculo"]): [tuple(v) for v in r["visits"]] for r in vehicle_service_book(ledger).collect()}
    assert got == {car: sorted(v, key=lambda x: (x[1] or date.max, x[0])) for car, v in books.items()}


def test_lines_find_their_order_again(ledger):
    rows, donors = ledger.collect(), defaultdict(list)
    for r in rows:
        if r["folio"] is not None and r["fecha"]:
            donors[r["cliente"], r["vehiculo"]].append((r["fecha"], r["folio"]))
    want = []
    for r in rows:
        folio, days = r["folio"], None
        if folio is None and None not in (r["cliente"], r["vehiculo"], r["fecha"]):
            away = [(abs((day - r["fecha"]).days), other) for day, other in donors[r["cliente"], r["vehiculo"]]]
            near = {f for d, f in away if d == min(away)[0] <= 30}
            if len(near) == 1:
                folio, days = near.pop(), min(away)[0]
        want.append((r["fecha"], folio, *r[2:], days, r["folio"] is None))
    assert any(w[-2] for w in want) and _sorted(recover_folios(ledger).collect()) == _sorted(want)


def test_missing_costs_are_estimated(ledger):
    shares, costs = defaultdict(list), defaultdict(float)
    for r in item_reconciliation(ledger).collect():
        if (r["venta_ref"] or 0) > 0 and (r["costo_ref"] or 0) > 0:
            shares[r["descripcion"]].append(float(r["costo_ref"]) / float(r["venta_ref"]))
    every = _lower_median(sum(shares.values(), []))
    for r in sold_not_purchased(ledger).collect():
        costs[r["folio"]] += float(r["venta_ref"] or 0) * (_lower_median(s) if (s := shares.get(r["descripcion"])) else every)
    orders = {r["folio"]: r for r in order_summary(ledger).collect()}
    got = {r["folio"]: r for r in estimate_missing_costs(ledger).collect()}
    assert got.keys() == orders.keys() and any(costs.values())
    for folio, r in got.items():
        cost = costs.get(folio, 0.0) if folio is not None else 0.0
        profit, revenue = float(orders[folio]["utilidad_total"]) - cost, float(orders[folio]["total_venta"])
        assert (r["costo_estimado"], r["utilidad_corregida"]) == pytest.approx((cost, profit))
        assert r["pct_corregida"] == pytest.approx(profit / revenue if revenue > 0 else 0)


def test_without_any_known_cost_nothing_is_estimated(spark):
    core = spark.createDataFrame([(None, "1", "c", "v", "m", "VENTA", "REFACCION", "a", Decimal("5.00"))], CORE_SCHEMA)
    assert [tuple(r)[3:] for r in estimate_missing_costs(core).collect()] == [(0.0, 5.0, 1.0)]
    assert estimate_missing_costs(core.limit(0)).count() == 0


def test_lower_medians(spark):
    groups = {"a": [5, 5, 5, 9, 1, 1], "b": [1, 4], "c": [7], "d": list(range(300, 0, -1)) + [2] * 300}
    df = spark.createDataFrame([(g, v) for g, values in groups.items() for v in values], "g string, v int").repartition(6)
    assert {r["g"]: r["v"] for r in lower_medians(df, ["g"], "v").collect()} == {g: _lower_median(v) for g, v in groups.items()}
    assert [r["v"] for r in lower_medians(df, [], "v").collect()] == [_lower_median(sum(groups.values(), []))]
