import os
from dataclasses import replace

import pandas as pd
import pytest
from pyspark.sql import functions as F

from plaguecast.plans.features import climate_history_features, production_features
from plaguecast.plans.spine import label_spine
from plaguecast.sources.datasets import (DatasetPathError, DatasetVersionError, read_dataset,
                                         read_manifest, write_dataset)
from plaguecast.sources.tables import read_table
from tests.builders import sample, samples_df
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def small_dataset(spark):
    # Made-up rows shaped like a dataset: codes with leading zeros must survive CSV.
    return spark.createDataFrame(
        [("1000-001__2020", "1000-001", 2020, 1, "clean_positive", "03", 2, 1.5),
         ("1000-002__2020", "1000-002", 2020, 0, "clean_negative", None, None, None)],
        "record_id string, lot_key string, target_rainy_year int, target int, "
        "target_status string, prod_variedad string, prod_no_corte int, rain double")


def test_write_once_and_read_back(spark, small_dataset, tmp_path):
    first = write_dataset(spark, small_dataset, str(tmp_path), "recipe", "v1")
    assert write_dataset(spark, small_dataset, str(tmp_path), "recipe", "v1") == first
    assert first["fingerprint"]["rows"] == 2
    back = read_dataset(spark, first["path"])
    assert_same_rows(back.toPandas(), small_dataset.toPandas())
    assert read_manifest(spark, first["path"])["summary"]["rows"] == 2


def test_limited_version_never_stands_in_for_the_full_one(spark, small_dataset, tmp_path):
    write_dataset(spark, small_dataset.limit(1), str(tmp_path), "recipe", "v1")
    with pytest.raises(DatasetVersionError):
        write_dataset(spark, small_dataset, str(tmp_path), "recipe", "v1")


def test_read_csv_with_quotes_and_line_ends(spark, tmp_path):
    # Made-up text with everything that CSV must quote.
    rows = pd.DataFrame({"record_id": ["a", "b"], "note": ['say "x", ok', "two\nlines"], "rain": [1.5, 2.0]})
    rows.to_csv(tmp_path / "quoted.csv", index=False)
    assert read_dataset(spark, str(tmp_path / "quoted.csv")).toPandas().equals(rows)


def test_read_csv_keeps_codes_as_text(spark, small_dataset, tmp_path):
    path = str(tmp_path / "ds.csv")
    small_dataset.toPandas().to_csv(path, index=False)
    back = read_dataset(spark, path, categorical_columns=("prod_variedad", "prod_no_corte"))
    assert dict(back.dtypes)["prod_variedad"] == "string"
    assert back.where(F.col("record_id") == "1000-001__2020").first()["prod_variedad"] == "03"


def test_read_parts_with_different_columns(spark, small_dataset, tmp_path):
    folder = str(tmp_path / "parts")
    small_dataset.limit(1).write.parquet(folder)
    small_dataset.drop("rain").write.mode("append").parquet(folder)
    back = read_dataset(spark, folder)
    assert "rain" in back.columns and back.count() == 3


def test_bad_paths_fail_clearly(spark, tmp_path):
    with pytest.raises(DatasetPathError, match="does not exist"):
        read_dataset(spark, str(tmp_path / "missing.parquet"))
    os.makedirs(tmp_path / "empty")
    with pytest.raises(DatasetPathError, match="no Parquet"):
        read_dataset(spark, str(tmp_path / "empty"))
    (tmp_path / "data.json").write_text("{}")
    with pytest.raises(DatasetPathError, match="unsupported"):
        read_dataset(spark, str(tmp_path / "data.json"))


def test_no_leakage_from_after_the_cutoff(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    samples = read_table(spark, root, "pest_samples")
    spine = label_spine(samples)
    production = read_table(spark, root, "lot_production")
    climate = read_table(spark, root, "lot_climate_pentads")
    probe = spine.orderBy("lot_key", "target_rainy_year").first()
    year = probe["target_rainy_year"]
    # A record closed on 1 February and climate of the target year itself must not count.
    late_record = production.limit(1).select(
        F.lit(probe["productivity_lot_key"]).alias("lote"), "zafra",
        F.lit(f"{year}-02-01").alias("cierre"), *[c for c in production.columns
                                                  if c not in ("lote", "zafra", "cierre")])
    same_year = climate.limit(1).select(
        F.lit(probe["lot_key"]).alias("cod_cg"), F.make_date(F.lit(year), F.lit(7), F.lit(1))
        .alias("fecha_inicio"), F.lit(7).alias("mes"),
        *[c for c in climate.columns if c not in ("cod_cg", "fecha_inicio", "mes")])
    # Rows dated after the cutoff of year Y may only change features of later years.
    upto = F.col("target_rainy_year") <= year
    before_p = production_features(spine, production).where(upto).toPandas()
    after_p = production_features(spine, production.unionByName(late_record)).where(upto)
    assert_same_rows(after_p.toPandas(), before_p)
    before_c = climate_history_features(spine, climate).where(upto).toPandas()
    after_c = climate_history_features(spine, climate.unionByName(same_year)).where(upto)
    assert_same_rows(after_c.toPandas(), before_c)
    later = climate_history_features(spine, climate.unionByName(same_year)).where(
        (F.col("lot_key") == probe["lot_key"]) & (F.col("target_rainy_year") > year))
    if later.count():
        assert later.agg(F.min("hist_rainy_year_count")).first()[0] >= 1


def test_prediction_frame_matches_dataset_features(spark, data_dir):
    from plaguecast.plans.dataset import (build_training_dataset, inputs_from_tables,
                                          prediction_frame)
    root = os.path.join(data_dir, "sf0.001")
    inputs = inputs_from_tables(spark, root)
    ds = build_training_dataset(inputs).where("target_rainy_year = 2020")
    frame = prediction_frame(inputs, 2020)
    feature_cols = [c for c in frame.columns if c not in ("productivity_lot_key",)]
    assert frame.count() == frame.select("lot_key").distinct().count()
    got = frame.join(ds.select("record_id"), "record_id").select(*feature_cols).toPandas()
    want = ds.select(*feature_cols).toPandas()
    assert len(want) > 0
    assert_same_rows(got, want)


def test_prediction_frame_has_lots_sampled_only_in_2021(spark, data_dir):
    from plaguecast.plans.dataset import inputs_from_tables, prediction_frame
    samples = samples_df(spark, [sample("a", "1000-001", "2021-07-01", 0.1), sample("b", "1000-002", "2020-07-01", 0.1)])
    inputs = replace(inputs_from_tables(spark, os.path.join(data_dir, "sf0.001")), samples=samples)
    assert {r.lot_key for r in prediction_frame(inputs, 2025).collect()} == {"1000-001", "1000-002"}
