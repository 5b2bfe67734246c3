"""Learning on a made-up dataset with a planted signal (small boosters keep tests fast)."""

import json
import math

import pytest
from pyspark.sql import functions as F

from plaguecast import jobs
from plaguecast.recipe import RunSettings

SETTINGS = RunSettings(train_periods=("2016", "2017", "2018", "2019"),
                       evaluation_periods=("2020",), categorical_columns=("variety",),
                       metadata_columns=("lot",), num_trees=30, max_depth=3,
                       early_stopping_rounds=5)


@pytest.fixture(scope="module")
def planted(spark):
    # Made-up lot-years: the label follows rain and the variety, with noise and gaps.
    rows = spark.range(1000).select(
        "id", F.concat(F.lit("r"), F.col("id").cast("string")).alias("record_id"),
        F.concat(F.lit("lot"), (F.col("id") % 97).cast("string")).alias("lot"),
        (F.lit(2016) + F.col("id") % 5).cast("int").alias("target_rainy_year"),
        (F.rand(11) * 50).alias("rain"), F.rand(12).alias("noise"),
        F.when(F.col("id") % 3 == 0, F.lit("03")).when(F.col("id") % 3 == 1, F.lit("16"))
        .otherwise(F.lit(None)).alias("variety"))
    rows = rows.withColumn("rain", F.when(F.col("id") % 17 == 0, F.lit(None))
                           .when(F.col("id") % 29 == 0, F.lit(float("inf")))
                           .otherwise(F.col("rain")))
    score = F.coalesce(F.col("rain"), F.lit(25.0)) / 50 + F.when(F.col("variety") == "03", 0.3) \
        .otherwise(0.0) + (F.rand(13) - 0.5) * 0.4
    return rows.withColumn("target", (score > 0.75).cast("int")).drop("id").cache()


def test_accuracy_on_the_training_dataset(spark, small_root):
    rows = jobs.train_baseline_model(spark, small_root).collect()
    folds = [row.roc_auc for row in rows if row.scope == "oof" and row.roc_auc is not None]
    assert sum(folds) / len(folds) >= 0.56
    assert [row.roc_auc >= 0.58 for row in rows if row.scope == "evaluation"] == [True]
