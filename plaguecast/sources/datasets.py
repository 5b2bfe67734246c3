"""Reading and writing built training datasets, with a manifest.

A dataset version is written once under ``ml_dataset_<recipe>_<version>.parquet`` in the
output folder: the parts and the manifest go to a staging folder first, which is renamed
into place only when complete, so a rerun after a stop finds either the whole version
or none of it.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plaguecast import recipe
from plaguecast.operators.fingerprint import content_digest
from plaguecast.session import (is_directory, list_files, path_exists, read_text,
                                rename_path, write_text)


MANIFEST_NAME = "_manifest.json"


class DatasetVersionError(ValueError):
    """A finished version exists that was built from other inputs or with another limit."""


class DatasetPathError(ValueError):
    """The given path does not hold a readable dataset."""


def read_dataset(spark: SparkSession, path: str,
                 categorical_columns: tuple[str, ...] = recipe.CATEGORICAL_FEATURES) -> DataFrame:
    """Read a dataset from one Parquet file, a folder of Parquet parts or a CSV file.

    Parts of a folder may differ in optional columns (schemas are merged).  From CSV the
    declared categorical columns are read as text, so codes keep leading zeros.
    """
    clean = path.rstrip("/")
    if not path_exists(spark, clean):
        raise DatasetPathError(f"dataset path does not exist: {path}")
    lower = clean.lower()
    if lower.endswith(".csv"):
        reader = spark.read.options(header=True, escape='"', multiLine=True)
        inferred = reader.options(inferSchema=True).csv(clean).schema
        schema = T.StructType([T.StructField(f.name, T.StringType(), True)
                               if f.name in categorical_columns else f
                               for f in inferred.fields])
        return reader.options(inferSchema=False).schema(schema).csv(clean)
    if is_directory(spark, clean):
        if not any(n.endswith(".parquet") for n, _, _ in _walk(spark, clean)):
            raise DatasetPathError(f"folder has no Parquet parts: {path}")
        return spark.read.option("mergeSchema", "true").parquet(clean)
    if lower.endswith(".parquet"):
        return spark.read.parquet(clean)
    raise DatasetPathError(f"unsupported dataset file type: {path}")


def _walk(spark: SparkSession, folder: str):
    for name, size, is_dir in list_files(spark, folder):
        if name.startswith("_") or name.startswith("."):
            continue
        if is_dir:
            yield from _walk(spark, f"{folder}/{name}")
        else:
            yield name, size, is_dir


def dataset_path(output_dir: str, recipe_name: str, version: str) -> str:
    return f"{output_dir.rstrip('/')}/ml_dataset_{recipe_name}_{version}.parquet"


def storage_stats(spark: SparkSession, path: str) -> dict:
    parts = [(n, s) for n, s, _ in _walk(spark, path) if n.endswith(".parquet")]
    return {"bytes": sum(s for _, s in parts), "parts": len(parts)}


def dataset_summary(ds: DataFrame, top_missing: int = 20) -> DataFrame:
    """One row describing a dataset: size, feature count, classes, years, statuses and the
    most-missing columns (NaN counts as missing; ties keep column order)."""
    meta = {"record_id", *[c for c in recipe.SPINE_BLOCK if c != "target_rainy_year"]}
    n_features = len([c for c in ds.columns if c not in meta])
    types = {f.name: f.dataType for f in ds.schema.fields}

    def missing(c):
        col = F.col(c)
        if isinstance(types[c], (T.DoubleType, T.FloatType)):
            return col.isNull() | F.isnan(col)
        return col.isNull()

    statuses = ("clean_negative", "clean_negative_with_suspicious_measurement",
                "clean_positive", "unknown_no_valid_nymph_observation")
    y = F.col("target")
    wide = ds.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(y == 1).alias("target_positive"),
        F.count_if(y == 0).alias("target_negative"),
        F.avg(y).alias("target_rate"),
        F.array_sort(F.collect_set("target_rainy_year")).alias("target_years"),
        *[F.count_if(F.col("target_status") == s).alias(f"_st{i}") for i, s in enumerate(statuses)],
        *[F.count_if(missing(c)).alias(f"_m{i}") for i, c in enumerate(ds.columns)])
    rows = F.col("rows")
    miss = F.array(*[F.struct(F.lit(c).alias("column"),
                              F.try_divide(F.col(f"_m{i}").cast("double"),
                                           rows.cast("double")).alias("missing_rate"),
                              F.lit(i).alias("_pos"))
                     for i, c in enumerate(ds.columns)])
    ordered = F.array_sort(miss, lambda a, b: F.when(
        a["missing_rate"] > b["missing_rate"], -1).when(
        a["missing_rate"] < b["missing_rate"], 1).otherwise(a["_pos"] - b["_pos"]))
    top = F.transform(F.slice(ordered, 1, top_missing),
                      lambda s: F.struct(s["column"].alias("column"),
                                         s["missing_rate"].alias("missing_rate")))
    status_map = F.map_filter(
        F.map_from_arrays(F.array(*[F.lit(s) for s in statuses]),
                          F.array(*[F.col(f"_st{i}") for i in range(len(statuses))])),
        lambda k, v: v > 0)
    return wide.select(
        "rows", F.lit(len(ds.columns)).alias("columns"), F.lit(n_features).alias("feature_columns"),
        "target_positive", "target_negative", "target_rate",
        F.col("target_years").cast("array<int>").alias("target_years"),
        status_map.alias("target_status_counts"), top.alias("missingness_top20"))


def finished_version(spark: SparkSession, output_dir: str, recipe_name: str, version: str,
                     identity: dict) -> dict | None:
    """Manifest of a complete version, if there is one; an error if its identity differs."""
    target = dataset_path(output_dir, recipe_name, version)
    if not path_exists(spark, f"{target}/{MANIFEST_NAME}"):
        return None
    manifest = read_manifest(spark, target)
    if manifest.get("identity") != identity:
        raise DatasetVersionError(f"{target} was built from other inputs or with another row limit")
    return manifest


def write_dataset(spark: SparkSession, ds: DataFrame, output_dir: str, recipe_name: str,
                  version: str, manifest_extra: dict | None = None,
                  identity: dict | None = None) -> dict:
    """Write one dataset version with its manifest, unless that version is already complete.

    ``identity`` tells what the version was built from; without it the row count stands in.
    A finished version with another identity is an error, never a substitute.  Returns the
    manifest, which records the identity, content digest, byte size and part count.
    """
    target = dataset_path(output_dir, recipe_name, version)
    identity = identity or {"rows": ds.count()}
    if finished := finished_version(spark, output_dir, recipe_name, version, identity):
        return finished
    staging = f"{target}.staging-{dt.datetime.now(dt.timezone.utc).strftime('%Y%m%d%H%M%S%f')}"
    ds.write.mode("errorifexists").parquet(staging)
    written = spark.read.parquet(staging)
    summary = dataset_summary(written).first().asDict(recursive=True)
    manifest = {
        "recipe": recipe_name, "version": version, "path": target, "identity": identity,
        "created_at_utc": dt.datetime.now(dt.timezone.utc).isoformat(),
        "label_rule": recipe.LABEL_RULE_TEXT,
        "summary": summary,
        "fingerprint": {**content_digest(written), **storage_stats(spark, staging)},
        **(manifest_extra or {}),
    }
    # The manifest travels inside the folder, so one rename publishes data and manifest.
    write_text(spark, f"{staging}/{MANIFEST_NAME}",
               json.dumps(manifest, indent=2, sort_keys=True, default=str))
    if path_exists(spark, target):
        raise FileExistsError(f"{target} exists without a manifest; refusing to overwrite")
    if not rename_path(spark, staging, target):
        raise OSError(f"could not publish {staging} as {target}")
    return manifest


def read_manifest(spark: SparkSession, dataset: str) -> dict:
    return json.loads(read_text(spark, f"{dataset.rstrip('/')}/{MANIFEST_NAME}"))
