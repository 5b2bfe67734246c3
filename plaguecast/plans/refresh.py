"""Bringing a built training dataset up to date after a delivery of field samples.

Every feature of a lot-year depends on that lot's own samples, and on tables that a delivery
of samples does not touch.  Only lots with new samples are therefore built again; all other
rows are taken over from the previous version.  The result equals a full rebuild.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plaguecast.operators.fingerprint import content_digest
from plaguecast.plans.dataset import RecipeInputs, build_training_dataset
from plaguecast.sources.datasets import read_dataset, write_dataset

_TOLERANCE = 1e-9  # relative, between floating-point values that count as equal


def refreshed_dataset(previous: DataFrame, inputs: RecipeInputs, delivered: DataFrame) -> DataFrame:
    """The dataset after ``delivered`` joined the samples of ``inputs``, from its previous version."""
    lots = delivered.select("environmental_lot_key").where("environmental_lot_key IS NOT NULL").distinct()
    samples = inputs.samples.join(lots, "environmental_lot_key", "left_semi").unionByName(delivered)
    rebuilt = build_training_dataset(replace(inputs, samples=samples.select(inputs.samples.columns)))
    kept = previous.join(lots, F.col("lot_key") == F.col("environmental_lot_key"), "left_anti")
    return kept.unionByName(rebuilt)


def _differs(before: Column, after: Column, kind: T.DataType) -> Column:
    """Whether two values differ; nulls are equal, as are NaNs and nearly equal doubles."""
    same = before.eqNullSafe(after)
    if isinstance(kind, (T.DoubleType, T.FloatType)):
        near = F.abs(before - after) <= F.lit(_TOLERANCE) * F.greatest(F.abs(before), F.abs(after))
        same = same | F.coalesce(near & ~F.isnan(before) & ~F.isnan(after), F.lit(False))
    return ~same


def dataset_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows of ``after`` that are new or differ from ``before`` in any column, by record_id.

    Returns record_id, lot_key, target_rainy_year, change (added or changed), both targets and
    the names of the differing columns in dataset order (null for added rows).
    """
    old = before.select("record_id", F.struct(*before.columns).alias("old"))
    both = after.select("record_id", F.struct(*after.columns).alias("new")).join(old, "record_id", "left")
    differing = F.array_compact(F.array(*(
        F.when(_differs(F.col("old")[field.name], F.col("new")[field.name], field.dataType), F.lit(field.name))
        for field in after.schema)))
    added = F.col("old").isNull()
    return both.select(
        "record_id", "new.lot_key", "new.target_rainy_year", F.when(added, "added").otherwise("changed").alias("change"),
        F.col("old.target").cast("int").alias("target_before"), F.col("new.target").cast("int").alias("target_after"),
        F.when(~added, differing).alias("columns_changed")).where("columns_changed IS NULL OR size(columns_changed) > 0")


def write_refreshed_dataset(spark: SparkSession, manifest: dict, inputs: RecipeInputs, delivered: DataFrame,
                            output_dir: str) -> dict:
    """Write the dataset after a delivery as the version that follows the one of ``manifest``.

    The previous version stays as it is.  A version appears only once it is complete, and a
    rerun with the same previous version and delivery finds it; returns its manifest.
    """
    version = f"v{int(manifest['version'].removeprefix('v')) + 1:03d}"
    identity = {"previous": manifest["fingerprint"]["content_digest"], "delivered": content_digest(delivered)}
    refreshed = refreshed_dataset(read_dataset(spark, manifest["path"]), inputs, delivered)
    return write_dataset(spark, refreshed, output_dir, manifest["recipe"], version,
                         {"previous_version": manifest["version"]}, identity)
