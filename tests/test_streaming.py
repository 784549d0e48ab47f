"""Streaming jobs on small hand-built exports, with a stop and restart in the middle.

Orders, names and amounts below are made up for the tests.
"""

import os
import tempfile
from datetime import date, datetime
from decimal import Decimal

from folioscope.config import SHEET_HEADERS
from folioscope.streaming import changelog, sheets

SCHEMA = ("export_id bigint, fila bigint, exported_at timestamp_ntz, "
          + ", ".join(f"{h} string" for h in SHEET_HEADERS) + ", NOTAS string")


def _row(export_id, fila, fecha, folio, mov, con, item, monto, day):
    return (export_id, fila, datetime(2025, 3, day, 18), fecha, folio, "Ana", "Sedan", "Luis",
            mov, con, item, monto, "")


EXPORTS = [
    # export 1, 2025-03-01: two lines of order 1
    [_row(1, 1, "2025-03-01", "1", "VENTA", "REFACCION", "filtro", "100.00", 1),
     _row(1, 2, "2025-03-01", "1", "COMPRA", "REFACCION", "filtro", "$60.00", 1)],
    # export 2, 2025-03-20: a new date raises the high-water mark to 2025-03-20
    [_row(2, 3, "2025-03-20", "2", "VENTA", "MANO DE OBRA", "afinacion", "500", 20)],
    # export 3: 2025-02-18 is 30 days behind (kept), 2025-02-17 is 31 days behind (dropped)
    [_row(3, 4, "18/2/2025", "1", "VENTA", "REFACCION", "bujia", "40", 21),
     _row(3, 5, "2025-02-17", "2", "VENTA", "REFACCION", "banda", "70", 21),
     _row(3, 6, "", "2", "VENTA", "REFACCION", "banda", "1", 21)],
    # export 4: the purchase that matches order 1's bujia arrives late
    [_row(4, 7, "2025-02-18", "1", "COMPRA", "REFACCION", "bujia", "25", 22)],
]


def _land(spark, landing, exports, first_seq):
    for offset, rows in enumerate(exports):
        seq = first_seq + offset
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{landing}/seq={seq}")
        folder = f"{landing}/seq={seq}"
        for name in os.listdir(folder):
            os.utime(os.path.join(folder, name), (1_700_000_000 + seq, 1_700_000_000 + seq))


def _run(spark, job, per_batch=1):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, out, checkpoint = f"{root}/landing", f"{root}/out", f"{root}/checkpoint"
    schema = SCHEMA + ", seq int"
    _land(spark, landing, EXPORTS[:2], 1)
    job(sheets.read_exports(spark, landing, schema, per_batch), out, checkpoint)
    _land(spark, landing, EXPORTS[2:], 3)
    return job(sheets.read_exports(spark, landing, schema, per_batch), out, checkpoint)


def test_raw_append_survives_restart_without_repeats(spark):
    rows = _run(spark, sheets.append_to_raw).collect()
    assert sorted(r["fila"] for r in rows) == [1, 2, 3, 4, 5, 6, 7]
    assert [r["monto"] for r in rows if r["fila"] == 2] == ["$60.00"]


def test_watermark_drops_rows_more_than_thirty_days_behind(spark):
    for per_batch in (1, 3):
        got = {r["day"]: (r["revenue"], r["lines"]) for r in
               _run(spark, sheets.daily_revenue_watermarked, per_batch).collect()}
        assert got == {
            date(2025, 3, 1): (Decimal("100.00"), 1),
            date(2025, 3, 20): (Decimal("500.00"), 1),
            date(2025, 2, 18): (Decimal("40.00"), 1),
        }


def test_late_rows_are_flagged(spark):
    got = sorted((r["fila"], r["days_late"]) for r in _run(spark, sheets.flag_late_rows).collect())
    assert got == [(4, 31), (5, 32), (7, 32)]


def test_summary_and_unmatched_parts_follow_late_rows(spark):
    summary = {r["folio"]: r for r in _run(spark, sheets.maintain_order_summary).collect()}
    assert summary["1"]["venta_refacciones"] == Decimal("140.00")
    assert summary["1"]["costo_refacciones"] == Decimal("85.00")
    assert summary["1"]["fecha_inicio"] == date(2025, 2, 18)
    assert summary["1"]["piezas_ref_sin_compra"] == 0
    assert summary["2"]["venta_mano_obra"] == Decimal("500.00")
    assert summary["2"]["piezas_ref_sin_compra"] == 1
    counts = {r["folio"]: (r["piezas_sin_compra"], r["piezas_sin_venta"]) for r in
              _run(spark, sheets.maintain_unmatched_parts).collect()}
    # Order 1's bujia was unmatched after export 3 and matched by export 4, so order 1 drops out.
    assert counts == {"2": (1, 0)}


def test_one_large_batch_gives_the_same_tables(spark):
    jobs = (sheets.maintain_order_summary, sheets.maintain_unmatched_parts, sheets.daily_revenue_watermarked)
    for job in jobs:
        single, whole = (sorted(map(str, _run(spark, job, per_batch).collect())) for per_batch in (1, None))
        assert single == whole


def test_a_replayed_batch_is_stored_once(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/batches"
    rows = [spark.createDataFrame(r, "k string, v int") for r in ([("a", 1), (None, 1)], [("a", 2)], [("a", 3)])]
    for batch_id, batch in [(0, rows[0]), (1, rows[1]), (1, rows[2])]:
        changelog.write_batch(batch, path, batch_id)
    stored = changelog.read_batches(spark, path, rows[0].schema)
    assert stored.count() == 3
    assert {tuple(r) for r in changelog.latest(stored, ["k"]).collect()} == {("a", 3), (None, 1)}
    assert changelog.read_batches(spark, path + "-none", rows[0].schema).count() == 0
