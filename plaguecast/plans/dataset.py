"""The versioned point-in-time training dataset: labelled lot-years plus five feature families.

The spine is computed once and reused by every family; each family is a DataFrame at
the spine's grain, joined back on (lot_key, target_rainy_year).  Only trainable
lot-years enter the dataset, and ``record_id`` identifies each of them.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plaguecast import recipe
from plaguecast.plans import features
from plaguecast.plans.spine import label_spine, yearly_outcomes
from plaguecast.session import file_states, materialize, path_exists
from plaguecast.sources.datasets import finished_version, write_dataset
from plaguecast.sources.shapes import load_shape_snapshots
from plaguecast.sources.tables import table_path

SPINE_KEY = list(features.SPINE_KEY)


@dataclass
class RecipeInputs:
    """The source DataFrames a dataset build reads."""

    samples: DataFrame
    climate: DataFrame
    production: DataFrame
    snapshots: DataFrame
    outlook: DataFrame
    monthly: DataFrame


def feature_families(spine: DataFrame, inputs: RecipeInputs) -> dict[str, DataFrame]:
    """The five families, each keyed by (lot_key, target_rainy_year), in dataset order."""
    enso = features.enso_features(spine, inputs.outlook, inputs.monthly).drop(
        "enso_has_core_forecast_windows")
    return {
        "enso": enso,
        "climate_history": features.climate_history_features(spine, inputs.climate),
        "infestation_history": features.infestation_history_features(
            spine, yearly_outcomes(inputs.samples)),
        "production": features.production_features(spine, inputs.production),
        "shape": features.shape_features(spine, inputs.snapshots),
    }


def add_record_id(df: DataFrame) -> DataFrame:
    """Replace any existing id with a leading ``<lot_key>__<target_rainy_year>`` column."""
    rid = F.concat(F.col("lot_key"), F.lit("__"), F.col("target_rainy_year").cast("string"))
    rest = [c for c in df.columns if c != "record_id"]
    return df.select(rid.alias("record_id"), *rest)


def assemble_dataset(spine: DataFrame, families: dict[str, DataFrame]) -> DataFrame:
    """Trainable spine rows with the clean label as ``target`` and every family attached."""
    base = (spine.where(F.col("target_trainable"))
            .withColumnRenamed("target_plague_gt_050_clean", "target")
            .select(*recipe.SPINE_BLOCK))
    out = base
    for fam in families.values():
        out = out.join(fam, SPINE_KEY, "left")
    ordered = list(recipe.SPINE_BLOCK)
    for fam in families.values():
        ordered += [c for c in fam.columns if c not in SPINE_KEY]
    return add_record_id(out.select(*ordered))


def build_training_dataset(inputs: RecipeInputs, limit: int = 0) -> DataFrame:
    """The 89-column training dataset; ``limit`` > 0 keeps the first rows by (year, lot)."""
    # Five families and the assembly read the spine: compute it once.
    spine = materialize(label_spine(inputs.samples))
    ds = assemble_dataset(spine, feature_families(spine, inputs))
    if limit and limit > 0:
        ds = ds.orderBy("target_rainy_year", "lot_key").limit(limit)
    return ds


def inputs_from_tables(spark: SparkSession, root: str) -> RecipeInputs:
    """Read the recipe's sources from a folder of tables; the shape snapshot is loaded slim."""
    from plaguecast.sources.tables import read_table
    return RecipeInputs(
        samples=read_table(spark, root, "pest_samples"),
        climate=read_table(spark, root, "lot_climate_pentads"),
        production=read_table(spark, root, "lot_production"),
        snapshots=load_shape_snapshots(read_table(spark, root, "lot_shapes")),
        outlook=read_table(spark, root, "enso_outlook"),
        monthly=read_table(spark, root, "enso_monthly"),
    )


def recipe_text_hashes(sources: dict[str, str]) -> dict[str, str]:
    """SHA-256 of each recipe step's text (here: the source of the step's function)."""
    return {name: hashlib.sha256(text.encode("utf-8")).hexdigest()
            for name, text in sources.items()}


def build_identity(spark: SparkSession, root: str, limit: int = 0) -> dict:
    """What decides a built dataset: the source files, the row limit and the library's code."""
    package = Path(__file__).parent.parent
    code = hashlib.sha256()
    for part in ("functions", "operators", "plans", "sources"):
        for file in sorted((package / part).glob("*.py")):
            code.update(file.read_bytes())
    tables = ("pest_samples", "lot_climate_pentads", "lot_production", "lot_shapes",
              "enso_outlook", "enso_monthly")
    return {"sources": {name: file_states(spark, table_path(root, name)) for name in tables},
            "row_limit": limit, "code": code.hexdigest()}


def build_and_write_dataset(spark: SparkSession, root: str, output_dir: str,
                            recipe_name: str = "model1_january", version: str = "v001",
                            limit: int = 0) -> dict:
    """Build the dataset from the tables under ``root`` and write it as one version.

    Fails before building when the shape snapshot source is missing.  The manifest
    records the row count of every family, the dataset summary and fingerprint, the
    label rule and a hash of each recipe step's code.
    """
    import inspect

    if not path_exists(spark, table_path(root, "lot_shapes")):
        raise FileNotFoundError("the lot shape snapshot source is missing; nothing was built")
    identity = build_identity(spark, root, limit)
    if finished := finished_version(spark, output_dir, recipe_name, version, identity):
        return finished
    inputs = inputs_from_tables(spark, root)
    spine = materialize(label_spine(inputs.samples))
    families = feature_families(spine, inputs)
    ds = assemble_dataset(spine, families)
    if limit and limit > 0:
        ds = ds.orderBy("target_rainy_year", "lot_key").limit(limit)
    steps = {"label_spine": label_spine, "enso": features.enso_features,
             "climate_history": features.climate_history_features,
             "infestation_history": features.infestation_history_features,
             "production": features.production_features, "shape": features.shape_features,
             "assemble": assemble_dataset}
    extra = {
        "family_rows": {"spine": spine.count(),
                        **{name: fam.count() for name, fam in families.items()}},
        "recipe_hashes": recipe_text_hashes({n: inspect.getsource(f) for n, f in steps.items()}),
        "row_limit": limit,
    }
    return write_dataset(spark, ds, output_dir, recipe_name, version, extra, identity)


def prediction_frame(inputs: RecipeInputs, target_year: int) -> DataFrame:
    """Feature rows for the coming season: every lot sampled in any year, at ``target_year``.

    The same five families as the training dataset, with the same cutoffs, but no label:
    on 31 January of ``target_year`` these rows are what the model is asked to score.
    """
    spine = label_spine(inputs.samples, exclude_years=())
    # Each lot keeps the productivity key of its most recent spine year.
    probes = materialize(
        spine.groupBy("lot_key")
        .agg(F.max_by("productivity_lot_key", "target_rainy_year").alias("productivity_lot_key"))
        .withColumn("target_rainy_year", F.lit(int(target_year))))
    out = probes
    for fam in feature_families(probes, inputs).values():
        out = out.join(fam, SPINE_KEY, "left")
    return add_record_id(out)
