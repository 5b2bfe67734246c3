import json

from pyspark.sql import functions as F

from plaguecast import jobs
from plaguecast.plans.audit import TARGET_STATUSES, write_label_audit
from plaguecast.plans.categorical import write_categorical_reports
from plaguecast.session import read_text
from plaguecast.sources.publish import publish_replace, read_current


def test_a_stopped_replacement_leaves_the_previous_version(spark, tmp_path):
    table = tmp_path / "table"
    publish_replace(spark, spark.range(3), str(table))
    (table / "version-00000002-stopped").mkdir()  # stands for a write that never finished
    assert read_current(spark, str(table)).count() == 3
    publish_replace(spark, spark.range(5), str(table))
    assert read_current(spark, str(table)).count() == 5


def test_label_audit_is_written_with_its_reports(spark, small_root, tmp_path):
    rows = write_label_audit(jobs._audit(spark, small_root), str(tmp_path))
    overall = json.loads(read_text(spark, f"{tmp_path}/report_overall.json"))
    assert overall["total_rows"] == rows.count() == sum(overall["target_status_counts"].values())
    assert set(overall["target_status_counts"]) <= set(TARGET_STATUSES)
    years = spark.read.parquet(f"{tmp_path}/report_by_year")
    assert years.agg(F.sum("rows")).first()[0] == overall["total_rows"]
    edge = spark.read.parquet(f"{tmp_path}/edge_month_observations")
    assert edge.count() == overall["rows_with_edge_month_observations"]


def test_categorical_reports_are_written(spark, tmp_path):
    ds = spark.createDataFrame([("a", 2020), ("A", 2020), (None, 2021)], "soil string, target_rainy_year int")
    assert write_categorical_reports(ds, ["soil"], str(tmp_path)).first()["cardinality"] == 2
    rows = {name: spark.read.parquet(f"{tmp_path}/{name}").count() for name in (
        "summary", "top_values", "rare_levels", "normalization_collisions", "categorical_drift")}
    assert list(rows.values()) == [1, 3, 2, 1, 2]
