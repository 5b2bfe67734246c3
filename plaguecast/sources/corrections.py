"""Corrections of loaded field samples, delivered as CSV files.

Each delivery makes a new version of the corrected table: a folder with the merged samples, the
list of changes, the replaced sample versions and the rejected rows.  One small file, renamed
into place last, finishes a version and names its delivery.  A stop therefore leaves nothing
half applied, and a delivery that was applied is not applied again.  One delivery is merged at
a time.
"""

from __future__ import annotations

import json
import uuid
from collections import defaultdict
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plaguecast.session import (file_states, first_line, is_directory, list_files, path_exists, read_text, rename_path,
                                write_and_read, write_text)
from plaguecast.sources.field_samples import SOURCE_KEY, typed_columns, value_problems

_FINISHED = "_finished.json"


def read_delivery(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """The named columns of a CSV file or a folder of them, every value as text.

    Columns are matched by the header of each file, whatever their order; others are ignored.
    Quoted text may hold commas, doubled quotes, backslashes and line breaks.  Such files cannot
    be split, so a large delivery should come in many files.
    """
    files = [path]
    if is_directory(spark, path):
        files = [f"{path}/{name}" for name, size, folder in list_files(spark, path)
                 if size and not folder and name[0] not in "._"]
    if not files:
        raise FileNotFoundError(f"{path} holds no CSV file")
    by_header = defaultdict(list)
    for file in files:
        by_header[first_line(spark, file)].append(file)
    parts = []
    for alike in by_header.values():
        part = spark.read.options(header=True, multiLine=True, quote='"', escape='"').csv(alike)
        absent = [name for name in columns if name not in part.columns]
        if absent:
            raise ValueError(f"{alike[0]} lacks the columns {', '.join(absent)}")
        parts.append(part.select(*(F.col(f"`{name}`") for name in columns)))
    return reduce(DataFrame.unionByName, parts)


def apply_corrections(spark: SparkSession, delivery: str, loaded: DataFrame, table_path: str) -> DataFrame:
    """Merge a delivery into the samples and return one row for each added or replaced sample.

    ``loaded`` holds the samples before the first correction; later deliveries build on the
    last version under ``table_path``.  Of several rows of one record_id the latest ingested
    counts.  It replaces an older loaded version, is added if the record is new, and is set
    aside if another record already has its source row.  Rows with bad or missing values are
    set aside at once.
    """
    identity = json.dumps([delivery, file_states(spark, delivery)])
    versions = _finished_versions(spark, table_path)
    for folder in versions:
        if read_text(spark, f"{folder}/{_FINISHED}") == identity:
            return spark.read.parquet(f"{folder}/changes")
    current = spark.read.parquet(f"{versions[-1]}/samples") if versions else loaded
    rows = _typed(read_delivery(spark, delivery, loaded.columns), loaded)
    decided = write_and_read(_decided(rows.where("size(problems) = 0"), current), "decided-corrections")

    target = f"{table_path.rstrip('/')}/version-{len(versions) + 1:08d}-{uuid.uuid4().hex[:12]}"
    replaced = decided.where("change = 'replaced'").select("id")
    applied = decided.where("change IN ('added', 'replaced')")
    kept = current.join(replaced, _record_id(current["record_id"]) == replaced["id"], "left_anti")
    kept.unionByName(applied.select("sample.*")).write.parquet(f"{target}/samples")
    current.join(replaced, _record_id(current["record_id"]) == replaced["id"], "left_semi").write.parquet(
        f"{target}/replaced")
    taken = F.array(F.struct(F.lit(None).cast("string").alias("column"), F.lit("duplicate_source_row").alias("problem")))
    rows.where("size(problems) > 0").select("delivered.*", "problems").unionByName(
        decided.where("change = 'rejected'").select("delivered.*", taken.alias("problems"))).write.parquet(
        f"{target}/rejected")
    applied.select(F.col("id").alias("record_id"), "change", F.col("before.ninfas_tallo").alias("ninfas_before"),
                   F.col("sample.ninfas_tallo").alias("ninfas_after")).write.parquet(f"{target}/changes")
    write_text(spark, f"{target}/{_FINISHED}.writing", identity)
    if not rename_path(spark, f"{target}/{_FINISHED}.writing", f"{target}/{_FINISHED}"):
        raise OSError(f"could not finish {target}")
    return spark.read.parquet(f"{target}/changes")


def corrected_samples(spark: SparkSession, table_path: str) -> DataFrame:
    """The merged samples after the last delivery."""
    return spark.read.parquet(f"{_finished_versions(spark, table_path)[-1]}/samples")


def replaced_samples(spark: SparkSession, table_path: str) -> DataFrame:
    """Every sample version that a delivery has replaced."""
    return spark.read.parquet(*(f"{folder}/replaced" for folder in _finished_versions(spark, table_path)))


def rejected_rows(spark: SparkSession, table_path: str) -> DataFrame:
    """Every delivered row that was set aside, as text, with its problems."""
    return spark.read.parquet(*(f"{folder}/rejected" for folder in _finished_versions(spark, table_path)))


def _finished_versions(spark: SparkSession, table_path: str) -> list[str]:
    if not path_exists(spark, table_path):
        return []
    folders = sorted(f"{table_path.rstrip('/')}/{name}" for name, _, folder in list_files(spark, table_path)
                     if folder and name.startswith("version-"))
    return [folder for folder in folders if path_exists(spark, f"{folder}/{_FINISHED}")]


def _record_id(text: Column) -> Column:
    return F.lower(F.trim(text))


def _typed(delivered: DataFrame, loaded: DataFrame) -> DataFrame:
    """Each delivered row as text (``delivered``), as a sample (``sample``), and its ``problems``."""
    values, problems = typed_columns(delivered, loaded.schema)
    return write_and_read(delivered.select(
        F.struct(*delivered.columns).alias("delivered"), F.struct(*values).alias("sample"),
        value_problems(loaded.schema, problems).alias("problems")), "typed-corrections")


def _decided(rows: DataFrame, current: DataFrame) -> DataFrame:
    """One delivered version for each record, the loaded version ``before`` it, and its ``change``."""
    order = F.struct("sample.ingested_at_utc", *(f"sample.{name}" for name in SOURCE_KEY), "sample.ninfas_tallo", "delivered")
    latest = rows.groupBy(_record_id(F.col("sample.record_id")).alias("id")).agg(
        F.max_by(F.struct("delivered", "sample"), order).alias("row")).select(
        "id", "row.*", *(F.col(f"row.sample.{name}").alias(name) for name in SOURCE_KEY))
    candidates = write_and_read(latest, "latest-corrections")
    keys = candidates.select("id", *SOURCE_KEY)
    stated = current.select(_record_id(F.col("record_id")).alias("id"), "ingested_at_utc", "ninfas_tallo", *SOURCE_KEY)
    taken = keys.unionByName(stated.select("id", *SOURCE_KEY).join(keys, list(SOURCE_KEY), "left_semi")).groupBy(
        *SOURCE_KEY).agg((F.min("id") != F.max("id")).alias("taken"))
    before = stated.join(keys, "id", "left_semi").groupBy("id").agg(
        F.max(F.struct("ingested_at_utc", "ninfas_tallo")).alias("before"))
    newer = F.col("sample.ingested_at_utc") > F.col("before.ingested_at_utc")
    return candidates.join(taken, list(SOURCE_KEY)).join(before, "id", "left").select(
        "id", "delivered", "sample", "before",
        F.when(F.col("taken"), F.lit("rejected")).when(F.col("before").isNull(), F.lit("added"))
        .when(newer, F.lit("replaced")).alias("change"))
