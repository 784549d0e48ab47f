"""Cleaning, loading and exporting on small hand-built inputs.

Names, folios and amounts below are made up for the tests.
"""

import os
import tempfile
from datetime import date
from decimal import Decimal

import pytest

from folioscope.config import  SHEET_HEADERS
from folioscope.functions.amounts import clean_amount, is_bad_amount
from folioscope.operators import cleaning, summary
from tests.ledgers import GOLDEN, core_frame, raw_frame

AMOUNTS = [
    ("$1,234.50", Decimal("1234.50"), False),
    (" $ 80 ", Decimal("80.00"), False),
    ("-$5", Decimal("-5.00"), False),
    ("$-5", Decimal("-5.00"), False),
    ("", None, False),
    ("  ", None, False),
    ("1e3", Decimal("1000.00"), False),
    (".5", Decimal("0.50"), False),
    ("5.", Decimal("5.00"), False),
    ("\t12", Decimal("12.00"), False),
    (" 12", Decimal("12.00"), False),
    ("1.005", Decimal("1.01"), False),
    ("1.234,56", Decimal("1.23"), False),
    ("$", None, True),
    ("(100)", None, True),
    ("1 000", None, True),
    ("12 MXN", None, True),
    ("N/A", None, True),
    ("nan", None, False),
    ("inf", None, False),
    ("1_000", None, False),
    ("1e20", None, False),
    (None, None, False),
]

DATES = [
    ("2025-03-04", date(2025, 3, 4)), ("4/3/2025", date(2025, 3, 4)), ("04/03/2025", date(2025, 3, 4)),
    ("", None), ("31/02/2025", None), ("4/3/25", None), ("2025-3-4", None), ("2025-03-04 10:00", None),
    ("31/4/2024", None), (None, None),
]


def test_amount_cleaning_and_gate(spark):
    df = spark.createDataFrame([(a,) for a, _, _ in AMOUNTS], "monto string")
    got = df.select(clean_amount("monto").alias("v"), is_bad_amount("monto").alias("bad")).collect()
    for (cell, value, bad), row in zip(AMOUNTS, got):
        assert row["v"] == value, cell
        assert row["bad"] == bad, cell


def test_to_core_keeps_every_line_and_cell(spark):
    raw = raw_frame(spark, [
        ("2025-01-05", " 007", "Ana ", "", None, "venta", "Refacción", "filtro", "$1,000.00"),
        ("2025-01-05", " 007", "Ana ", "", None, "venta", "Refacción", "filtro", "$1,000.00"),
        ("bad", "", "x", "y", "z", "COMPRA", "REFACCION", None, "pendiente"),
    ])
    rows = cleaning.to_core(raw).collect()
    assert len(rows) == 3
    assert rows[0]["folio"] == " 007" and rows[0]["cliente"] == "Ana " and rows[0]["mecanico"] is None
    assert rows[0]["monto"] == Decimal("1000.00")
    assert rows[2]["fecha"] is None and rows[2]["monto"] is None and rows[2]["folio"] == ""


def test_quarantine_reasons(spark):
    raw = raw_frame(spark, [
        ("2025-01-05", "1", "a", "b", "c", "VENTA", "REFACCION", "x", "10"),
        ("31/02/2025", " ", "a", "b", "c", "VENTA ", "REFACCION", "x", "N/A"),
        ("", None, "a", "b", "c", None, "MANO DE OBRA", "x", ""),
    ])
    rows = cleaning.quarantine_reasons(raw).collect()
    assert [r["reasons"] for r in rows] == [
        [], ["bad_amount", "bad_date", "no_folio", "unknown_label"], ["no_folio", "unknown_label"]]
    assert [r["quarantined"] for r in rows] == [False, True, True]


def _sheet(spark, rows, headers=SHEET_HEADERS, extra=True):
    cols = list(headers) + (["NOTAS"] if extra else [])
    data = [tuple(r) + (("nota",) if extra else ()) for r in rows]
    return spark.createDataFrame(data, ", ".join(f"`{c}` string" for c in cols))


def test_loading_the_same_sheet_twice_doubles_money_not_ratios(spark):
    core = core_frame(spark, GOLDEN)
    once = {r["folio"]: r for r in summary.order_summary(core).collect()}
    twice = {r["folio"]: r for r in summary.order_summary(core.unionAll(core)).collect()}
    for k in once:
        assert twice[k]["venta_refacciones"] == 2 * once[k]["venta_refacciones"]
        assert twice[k]["piezas_ref_sin_venta"] == once[k]["piezas_ref_sin_venta"]


def _read_report(path):
    lines = []
    for name in sorted(os.listdir(path)):
        if name.endswith(".csv"):
            with open(os.path.join(path, name), encoding="utf-8") as fh:
                lines.extend(fh.read().splitlines())
    return lines


def _write_csv(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write(text)


SHEET_CSV = (
    "FECHA,FOLIO,CLIENTE,VEHICULO,MECANICO,MOVIMIENTO,CONCEPTO,DESCRIPCION,MONTO,NOTAS\n"
    '2025-01-05,007,"Ana, Sra.",Sedan,Luis,VENTA,REFACCION,filtro,"$1,234.50",\n'
    "4/1/2025,007,Ana ,,Luis,COMPRA,REFACCION,filtro,$800,nota\n"
    '2025-01-06,007,Ana,Sedan,Luis,VENTA,MANO DE OBRA,"afinacion ""mayor""",1000,\n'
)
