"""Small hand-built inputs shaped like the source tables (values made up for the tests)."""

from __future__ import annotations

import datetime as dt

SAMPLE_SCHEMA = (
    "record_id string, environmental_lot_key string, productivity_lot_key string, "
    "zafra string, fecha date, ninfas_tallo double, ingenio string, mill_name string, "
    "qa_status string, flag_duplicado_exacto boolean, "
    "flag_ninfas_posible_error_muestreo boolean, flag_ninfas_extremo boolean, "
    "flag_ninfas_outlier boolean, flag_fecha_sospechosa boolean, "
    "flag_lote_cero_extra_ambiguo boolean, flag_lote_posible_cero_extra boolean")


def sample(rid, lot, date, ninfas, *, err=False, dup=False, prod=None, zafra="2020-2021",
           mill="03"):
    """One field-sample row; ``date`` is ISO text or None."""
    d = dt.date.fromisoformat(date) if date else None
    return (rid, lot, prod if prod is not None else f"L{lot.replace('-', '')}" if lot else None,
            zafra, d, ninfas, mill, "Ingenio Prueba", "ok", dup, err, False, False, False, False,
            False)


def samples_df(spark, rows):
    return spark.createDataFrame(rows, SAMPLE_SCHEMA)
