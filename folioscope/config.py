"""Shared names and business constants of the ledger."""

from decimal import Decimal

# The nine ledger columns, in table order.
LEDGER_COLUMNS = [
    "fecha", "folio", "cliente", "vehiculo", "mecanico",
    "movimiento", "concepto", "descripcion", "monto",
]

# Worksheet headers as exported, in the same order as LEDGER_COLUMNS.
SHEET_HEADERS = [c.upper() for c in LEDGER_COLUMNS]

# Label values after upper-casing: sale and purchase movements, part and labor concepts.
SALE = "VENTA"
PURCHASE = "COMPRA"
PART = "REFACCION"
LABOR = "MANO DE OBRA"

# Share of labor revenue paid to the mechanic; the workshop keeps the rest.
LABOR_RATE = Decimal("0.30")

# Folio used for counter sales, which belong to no service order.
COUNTER_FOLIO = "MOSTRADOR"

# Core ledger types.
AMOUNT_TYPE = "decimal(18,2)"

# Layer namespaces and the tables inside them.
LAYERS = ("raw", "core", "mart")
RAW_TABLE = "raw.servicios"
CORE_TABLE = "core.servicios"
SUMMARY_VIEW = "mart.servicios_summary"

# Namespace of the report worksheets, and the worksheet that holds the summary.
REPORTS = "report"
REPORT_TAB = "core_servicios"

# Column order of the per-order summary.
SUMMARY_COLUMNS = [
    "folio", "cliente", "vehiculo", "mecanico", "fecha_inicio", "fecha_fin",
    "venta_refacciones", "costo_refacciones", "utilidad_refacciones",
    "venta_mano_obra", "pago_mecanico", "utilidad_mano_obra",
    "total_venta", "total_costos", "utilidad_total", "pct_utilidad",
    "piezas_ref_sin_compra", "piezas_ref_sin_venta",
]
