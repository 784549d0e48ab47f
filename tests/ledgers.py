"""Small hand-built ledgers for tests.

Names, amounts and orders below are made up for the tests.
"""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

CORE_SCHEMA = (
    "fecha date, folio string, cliente string, vehiculo string, mecanico string, "
    "movimiento string, concepto string, descripcion string, monto decimal(18,2)"
)
RAW_SCHEMA = ", ".join(
    f"{c} string" for c in
    ["fecha", "folio", "cliente", "vehiculo", "mecanico", "movimiento", "concepto", "descripcion", "monto"]
)

# One line per entry; each order pins down a rule of the summary.
GOLDEN = [
    ("2025-01-05", "1", "Ana", "Sedan", "Luis", "VENTA", "REFACCION", "filtro", "300.00"),
    ("2025-01-05", "1", "Ana", "Sedan", "Luis", "venta", "refaccion", "filtro", "200.00"),
    ("2025-01-04", "1", "Ana", "Sedan", "Luis", "COMPRA", "REFACCION", "filtro", "320.00"),
    ("2025-01-06", "1", "Ana", "Sedan", "Luis", "Venta", "Mano de Obra", "afinacion", "1000.00"),
    ("2025-01-07", "2", "Eva", "Pickup", "Luis", "VENTA", "REFACCION", "Balata", "400.00"),
    ("2025-01-07", "2", "Eva", "Pickup", "Luis", "VENTA", "REFACCION", "Balata", "400.00"),
    ("2025-01-07", "2", "Eva", "Pickup", "Luis", "COMPRA", "REFACCION", "balata", "250.00"),
    ("2025-01-08", "3", "Ivan", "Van", "Raul", "COMPRA", "REFACCION", "filtro", "150.00"),
    ("2025-01-09", "4", "Olga", "Coupe", "Raul", "VENTA", "REFACCION", None, "100.00"),
    ("2025-01-09", "4", "Olga", "Coupe", "Raul", "COMPRA", "REFACCION", None, "60.00"),
    ("2025-01-10", "5", "Paz", "Sedan", "Beto", "VENTA", "REFACCION", "bujia", "90.00"),
    ("2025-01-10", "5", "Paz", "Sedan", "Beto", "COMPRA", "REFACCION", "bujia", None),
    ("2025-01-11", "6", "Zoe", "Coupe", "Beto", "VENTA", "Refacción", "banda", "500.00"),
    ("2025-01-12", "6", "Ana", "Van", "Beto", "COMPRA", "MANO DE OBRA", "torno", "200.00"),
    ("2025-01-13", "6", "Ana", "Coupe", "Raul", "VENTA ", "REFACCION", "foco", "70.00"),
    ("2025-01-14", "7", "Rita", "Sedan", "Luis", "VENTA", "MANO DE OBRA", "reembolso", "-100.00"),
    (None, "8", "Saul", "Van", None, "VENTA", "MANO DE OBRA", "ajuste", "0.05"),
    ("2025-01-07", "10", "Tere", "Sedan", "Beto", "VENTA", "REFACCION", "", "50.00"),
    ("2025-01-07", "10", "Tere", "Sedan", "Beto", "COMPRA", "REFACCION", "", "20.00"),
    ("2025-01-07", None, "Ugo", "Van", "Luis", "VENTA", "MANO DE OBRA", "lavado", "999.00"),
    ("2025-01-07", None, "Ugo", "Van", "Luis", "VENTA", "REFACCION", "tapon", "10.00"),
]

# Expected summary, in output order: folio, cliente, vehiculo, mecanico, start, end,
# V, C, V-C, L, payout, labor share, revenue, costs, profit, ratio, unmatched sold, unmatched bought.
GOLDEN_SUMMARY = [
    ("1", "Ana", "Sedan", "Luis", "2025-01-04", "2025-01-06", "500", "320", "180", "1000", "300", "700", "1500", "620", "880", 0.586667, 0, 0),
    ("10", "Tere", "Sedan", "Beto", "2025-01-07", "2025-01-07", "50", "20", "30", "0", "0", "0", "50", "20", "30", 0.6, 0, 0),
    ("2", "Eva", "Pickup", "Luis", "2025-01-07", "2025-01-07", "800", "250", "550", "0", "0", "0", "800", "250", "550", 0.6875, 1, 1),
    (None, "Ugo", "Van", "Luis", "2025-01-07", "2025-01-07", "0", "0", "0", "0", "0", "0", "0", "0", "0", 0.0, 0, 0),
    ("3", "Ivan", "Van", "Raul", "2025-01-08", "2025-01-08", "0", "150", "-150", "0", "0", "0", "0", "150", "-150", 0.0, 0, 1),
    ("4", "Olga", "Coupe", "Raul", "2025-01-09", "2025-01-09", "100", "60", "40", "0", "0", "0", "100", "60", "40", 0.4, 1, 1),
    ("5", "Paz", "Sedan", "Beto", "2025-01-10", "2025-01-10", "90", "0", "90", "0", "0", "0", "90", "0", "90", 1.0, 0, 0),
    ("6", "Zoe", "Van", "Raul", "2025-01-11", "2025-01-13", "0", "0", "0", "0", "0", "0", "0", "0", "0", 0.0, 0, 0),
    ("7", "Rita", "Sedan", "Luis", "2025-01-14", "2025-01-14", "0", "0", "0", "-100", "-30", "-70", "-100", "-30", "-70", 0.0, 0, 0),
    ("8", "Saul", "Van", None, None, None, "0", "0", "0", "0.05", "0.015", "0.035", "0.05", "0.015", "0.035", 0.7, 0, 0),
]


def core_rows(rows):
    """Raw-looking tuples to typed core tuples."""
    out = []
    for r in rows:
        fecha = date.fromisoformat(r[0]) if r[0] else None
        monto = Decimal(r[8]) if r[8] is not None else None
        out.append((fecha, *r[1:8], monto))
    return out


def core_frame(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(core_rows(rows), CORE_SCHEMA)


def raw_frame(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, RAW_SCHEMA)
