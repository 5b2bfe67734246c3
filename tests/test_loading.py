import os

import pytest
from pyspark.sql import functions as F

from plaguecast import jobs
from plaguecast.operators.constraints import ConstraintViolation
from plaguecast.sources.field_samples import batch_violations, load_batch, view_counts
from plaguecast.sources.publish import publish_append, read_appended
from plaguecast.sources.shapes import replace_snapshot_table
from plaguecast.sources.tables import read_table


def _files(folder):
    return sorted(os.path.relpath(os.path.join(d, f), folder)
                  for d, _, fs in os.walk(folder) for f in fs)


def test_batch_with_violations_writes_nothing(spark, small_root, tmp_path):
    loaded = read_table(spark, small_root, "pest_samples")
    table = str(tmp_path / "samples")
    publish_append(spark, loaded, table)
    before = _files(table)
    violations, report = load_batch(spark, read_table(spark, small_root, "pest_sample_batch"),
                                    table)
    assert violations is not None and violations.count() > 0
    assert report["appended_rows"] == 0 and _files(table) == before
    problems = {r["problem"] for r in violations.collect()}
    assert {"bad_value", "duplicate_record_id"} <= problems


def test_clean_batch_is_appended_once(spark, small_root, tmp_path):
    loaded = read_table(spark, small_root, "pest_samples")
    batch = read_table(spark, small_root, "pest_sample_batch")
    bad = batch_violations(batch, loaded).select("record_id").distinct()
    clean = batch.join(bad, "record_id", "left_anti")
    table = str(tmp_path / "samples")
    publish_append(spark, loaded, table)
    violations, report = load_batch(spark, clean, table)
    assert violations is None
    n = clean.count()
    assert report["appended_rows"] == n and report["total_rows"] == loaded.count() + n
    after = read_appended(spark, table, loaded.schema)
    assert view_counts(after)["total_rows"] == report["total_rows"]
    typed = after.join(clean.select(F.trim("record_id").alias("record_id")), "record_id")
    assert typed.where(F.col("flag_duplicado_exacto").isNull()).count() == 0
    # The same delivery again collides with the rows it just added.
    again, _ = load_batch(spark, clean, table)
    assert again is not None
    assert {r["problem"] for r in again.collect()} >= {"duplicate_record_id"}


def test_shape_snapshot_replaced_whole_or_not_at_all(spark, small_root, odd_root, tmp_path):
    target = str(tmp_path / "shapes")
    report = replace_snapshot_table(spark, read_table(spark, small_root, "lot_shapes"), target)
    assert report["rows"] > 0 and report["min_shape_year"] <= report["max_shape_year"]
    before = _files(target)
    with pytest.raises(ConstraintViolation):
        replace_snapshot_table(spark, read_table(spark, odd_root, "lot_shapes"), target)
    assert _files(target) == before


def test_delivery_values_must_be_written_as_their_type(spark, small_root):
    # Made-up values in one delivered row: blanks around a token make it a value.
    loaded = read_table(spark, small_root, "pest_samples")
    row = read_table(spark, small_root, "pest_sample_batch").limit(1)
    changed = row.withColumns({"area_ha": F.lit("1.5d"), "ninfas_tallo": F.lit(" NA "),
                               "longitude": F.lit(" -90.5 "), "latitude": F.lit("NA")})
    bad = {r["column"] for r in batch_violations(changed, loaded).where("problem = 'bad_value'").collect()}
    assert {"area_ha", "ninfas_tallo"} <= bad and not {"longitude", "latitude"} & bad
    with pytest.raises(ValueError, match="area_ha"):
        batch_violations(row.drop("area_ha"), loaded)


def test_a_second_delivery_is_checked_against_the_first(spark, small_root, tmp_path):
    loaded = read_table(spark, small_root, "pest_samples")
    batch = read_table(spark, small_root, "pest_sample_batch")
    bad = batch_violations(batch, loaded).select("record_id").distinct()
    root = str(tmp_path / "tables")
    loaded.write.parquet(f"{root}/pest_samples.parquet")
    batch.join(bad, "record_id", "left_anti").write.parquet(f"{root}/pest_sample_batch.parquet")
    assert jobs.load_field_samples(spark, root).isEmpty()
    again = {row.problem for row in jobs.load_field_samples(spark, root).collect()}
    assert again == {"duplicate_record_id", "duplicate_source_row"}
