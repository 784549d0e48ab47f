"""Order-level building blocks: parts, labor, date span and attributes per folio.

Each is a single ``groupBy("folio")`` with partial aggregation before the
shuffle, so a folio holding a large share of all lines costs one partial row
per task rather than a hot partition.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folioscope.functions.labels import is_labor_sale, is_part_purchase, is_part_sale

MONEY = "decimal(38,2)"


def _zero_sum(cond) -> F.Column:
    return F.coalesce(F.sum(F.when(cond, F.col("monto"))), F.lit(0)).cast(MONEY)


def parts_by_order(core: DataFrame) -> DataFrame:
    """Parts revenue and cost per folio with at least one part line; a missing side is 0."""
    sale, buy = is_part_sale(), is_part_purchase()
    return (
        core.filter(sale | buy)
        .groupBy("folio")
        .agg(_zero_sum(sale).alias("venta_refacciones"), _zero_sum(buy).alias("costo_refacciones"))
    )


def labor_by_order(core: DataFrame) -> DataFrame:
    """Labor revenue for every folio of the ledger; orders without labor sales get 0."""
    return core.groupBy("folio").agg(_zero_sum(is_labor_sale()).alias("venta_mano_obra"))


def order_date_span(core: DataFrame) -> DataFrame:
    """First and last entry date of every order."""
    return core.groupBy("folio").agg(
        F.min("fecha").alias("fecha_inicio"), F.max("fecha").alias("fecha_fin")
    )


def order_attributes(core: DataFrame) -> DataFrame:
    """Greatest customer, vehicle and mechanic per order, each chosen independently.

    Strings compare by code point, so lower case beats upper case and
    accented letters beat plain ones.
    """
    return core.groupBy("folio").agg(
        F.max("cliente").alias("cliente"),
        F.max("vehiculo").alias("vehiculo"),
        F.max("mecanico").alias("mecanico"),
    )


# Reference SQL (DuckDB dialect) over a ``ledger_core`` table.
PARTS_BY_ORDER_SQL = """
SELECT folio,
  CAST(coalesce(sum(CASE WHEN upper(movimiento) = 'VENTA' THEN monto END), 0) AS DECIMAL(38,2)) AS venta_refacciones,
  CAST(coalesce(sum(CASE WHEN upper(movimiento) = 'COMPRA' THEN monto END), 0) AS DECIMAL(38,2)) AS costo_refacciones
FROM ledger_core
WHERE upper(concepto) = 'REFACCION' AND upper(movimiento) IN ('VENTA', 'COMPRA')
GROUP BY folio
"""
LABOR_BY_ORDER_SQL = """
SELECT folio, CAST(coalesce(sum(CASE WHEN upper(concepto) = 'MANO DE OBRA' AND upper(movimiento) = 'VENTA'
                                THEN monto ELSE 0 END), 0) AS DECIMAL(38,2)) AS venta_mano_obra
FROM ledger_core GROUP BY folio
"""
ORDER_DATE_SPAN_SQL = """
SELECT folio, min(fecha) AS fecha_inicio, max(fecha) AS fecha_fin FROM ledger_core GROUP BY folio
"""
ORDER_ATTRIBUTES_SQL = """
SELECT folio, max(cliente) AS cliente, max(vehiculo) AS vehiculo, max(mecanico) AS mecanico
FROM ledger_core GROUP BY folio
"""
