import pytest
from pyspark.sql import functions as F

from plaguecast.plans.dataset import build_training_dataset, inputs_from_tables
from plaguecast.plans.refresh import dataset_changes, refreshed_dataset, write_refreshed_dataset
from plaguecast.session import write_and_read
from plaguecast.sources.datasets import read_dataset, write_dataset


@pytest.fixture(scope="module")
def inputs(spark, small_root):
    return inputs_from_tables(spark, small_root)


@pytest.fixture(scope="module")
def previous(inputs):
    return write_and_read(build_training_dataset(inputs), "dataset")


@pytest.fixture(scope="module")
def delivered(inputs):
    """Made-up late samples: infested visits to some known lots in an earlier and in a new year."""
    visits = inputs.samples.where("environmental_lot_key IS NOT NULL AND productivity_lot_key IS NOT NULL").where(
        F.crc32(F.encode("environmental_lot_key", "UTF-8")) % F.lit(5) == F.lit(0)).limit(20)
    late = visits.withColumns({"zafra": F.lit("2018-2019"), "ninfas_tallo": F.lit(2.5),
                               "flag_duplicado_exacto": F.lit(False), "flag_ninfas_posible_error_muestreo": F.lit(False)})
    return write_and_read(late.withColumn("fecha", F.explode(F.array(
        *(F.to_date(F.lit(day)) for day in ("2019-07-01", "2031-07-01"))))), "late-samples")


def test_refresh_equals_a_full_rebuild(inputs, previous, delivered):
    after = write_and_read(refreshed_dataset(previous, inputs, delivered), "refreshed")
    inputs_after = type(inputs)(**{**vars(inputs), "samples": inputs.samples.unionByName(delivered)})
    full = write_and_read(build_training_dataset(inputs_after), "rebuilt")
    assert full.count() == after.count() and dataset_changes(full, after).count() == 0
    changes = dataset_changes(previous, after).collect()
    assert {row.change for row in changes} == {"added", "changed"}
    assert all(row.target_after == 1 for row in changes if row.target_before == 1)
    lots = {row.environmental_lot_key for row in delivered.collect()}
    assert {row.lot_key for row in changes} == lots
    assert any("plague_count_all_prior" in (row.columns_changed or ()) for row in changes if row.target_rainy_year > 2019)


def test_an_empty_delivery_changes_nothing(inputs, previous, delivered):
    assert dataset_changes(previous, refreshed_dataset(previous, inputs, delivered.limit(0))).count() == 0


def test_versions_follow_each_other(spark, inputs, previous, delivered, tmp_path):
    first = write_dataset(spark, previous, str(tmp_path), "model", "v001")
    second = write_refreshed_dataset(spark, first, inputs, delivered, str(tmp_path))
    assert second["version"] == "v002" and second["path"] != first["path"]
    assert write_refreshed_dataset(spark, first, inputs, delivered, str(tmp_path)) == second
    assert read_dataset(spark, first["path"]).count() == previous.count()


def test_differences_between_rows(spark):
    schema = "record_id string, lot_key string, target_rainy_year int, target int, a double, b string"
    nan = float("nan")
    before = [("1", "x", 2020, 0, 1.0, None), ("2", "x", 2021, 1, nan, "b"), ("3", "y", 2020, 0, None, "b"), ("4", "y", 2021, 0, 0.0, "b")]
    after = [("1", "x", 2020, 0, 1.0 + 1e-12, None), ("2", "x", 2021, 1, nan, "b"), ("3", "y", 2020, 1, nan, None),
             ("4", "y", 2021, 0, 0.0, "c"), ("5", "z", 2020, 1, None, None)]
    found = dataset_changes(spark.createDataFrame(before, schema), spark.createDataFrame(after, schema)).collect()
    assert sorted((r.record_id, r.change, r.target_before, r.target_after, r.columns_changed) for r in found) == [
        ("3", "changed", 0, 1, ["target", "a", "b"]), ("4", "changed", 0, 0, ["b"]), ("5", "added", None, 1, None)]
