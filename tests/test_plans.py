"""Physical-plan checks: no pairing joins, scans that prune and filter early."""

import pytest

from plaguecast import jobs
from plaguecast.sources.field_samples import batch_violations
from plaguecast.sources.shapes import load_shape_snapshots
from plaguecast.sources.tables import read_table

PAIRING = ("CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["training_dataset", "label_report_overall",
                                  "label_audit_slices", "lot_key_overlap", "fold_metrics",
                                  "threshold_sweep"])
def test_no_pairing_joins(spark, small_root, name):
    plan = _plan(getattr(jobs, name)(spark, small_root))
    assert not any(p in plan for p in PAIRING), name


def test_delivery_checks_pair_no_rows(spark, small_root):
    plan = _plan(batch_violations(read_table(spark, small_root, "pest_sample_batch"),
                                  read_table(spark, small_root, "pest_samples")))
    assert not any(p in plan for p in PAIRING)


def test_spine_scan_prunes_columns_and_pushes_filters(spark, small_root):
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    plan = _plan(jobs.label_spine(spark, small_root))
    scan = plan[plan.index("FileScan parquet"):]
    assert "IsNotNull(environmental_lot_key)" in scan and "IsNotNull(fecha)" in scan
    read_schema = scan[scan.index("ReadSchema:"):].split("\n")[0]
    assert "geometry" not in read_schema and "source_file" not in read_schema
    assert "partial_" in plan  # map-side combine before the shuffle


def test_shape_scan_never_reads_geometry(spark, small_root):
    plan = _plan(load_shape_snapshots(read_table(spark, small_root, "lot_shapes")))
    assert "geometry_wkt" not in plan
