"""Streaming ingestion of field-sample deliveries with quarantine and exact resume.

Deliveries are read with Structured Streaming's file source.  Each micro-batch is handled
by ``foreachBatch``:

1. every row is typed and checked as in :mod:`plaguecast.sources.field_samples`;
2. rows whose record id (without case) or source triple is already in the loaded table
   or in an earlier batch's accepted rows are rejected;
3. inside the batch, acceptance follows arrival order: a row is accepted when no earlier
   *accepted* row holds either of its keys.  This greedy rule is resolved in rounds: the
   rows that come first for both of their keys are accepted, rows sharing a key with an
   accepted row are rejected, and the rest is reconsidered.  Each round is a pair of
   grouped minimums, so no key's rows are ever gathered into one task;
4. accepted rows are appended typed to the sample table, rejected rows with their
   problems to the quarantine table, each batch as one folder named by its batch id.

The stream's checkpoint records which files each batch read.  A batch replayed after a
stop finds its folders already published and writes nothing again, so a restart at any
point neither loses nor repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plaguecast.session import is_directory, materialize, path_exists, rename_path
from plaguecast.sources.field_samples import (INTEGER_PATTERN, _missing, typed_batch,
                                              typed_columns)

ORDER = "_arrival"


def _key_columns(df: DataFrame) -> DataFrame:
    srow = F.trim(F.col("source_row"))
    return df.withColumn("_rid", F.lower(F.trim(F.col("record_id")))).withColumn(
        "_src", F.concat_ws("\u0001", F.col("source_file"), F.col("source_sheet"),
                            F.when(srow.rlike(INTEGER_PATTERN),
                                   srow.try_cast("int").cast("string"))))


def _taken_keys(loaded: DataFrame, asked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Keys of ``asked`` that are already in ``loaded``: only matching keys leave its scan."""
    keys = loaded.select(
        F.lower(F.trim(F.col("record_id"))).alias("_rid"),
        F.concat_ws("\u0001", "source_file", "source_sheet", F.col("source_row").cast("string")).alias("_src"))
    return tuple(keys.select(name).join(asked.select(name).distinct(), name, "left_semi").distinct()
                 for name in ("_rid", "_src"))


def resolve_arrivals(candidates: DataFrame) -> DataFrame:
    """Accepted rows among ``candidates`` (columns ``_rid``, ``_src``, ``ORDER``) under the
    rule: accept a row when no earlier accepted row shares its record id or source triple.

    Every round accepts at least the earliest remaining row, so the loop ends; the number
    of rounds is the length of the longest chain of rows linked by shared keys.
    """
    accepted, remaining = candidates.limit(0), materialize(candidates)
    while not remaining.isEmpty():
        first_rid = remaining.groupBy("_rid").agg(F.min(ORDER).alias("_r1"))
        first_src = remaining.groupBy("_src").agg(F.min(ORDER).alias("_s1"))
        winners = materialize(remaining.join(first_rid, "_rid").join(first_src, "_src").where(
            (F.col(ORDER) == F.col("_r1")) & (F.col(ORDER) == F.col("_s1"))).select(candidates.columns))
        accepted = accepted.unionByName(winners)
        remaining = materialize(remaining.join(winners.select("_rid"), "_rid", "left_anti")
                                .join(winners.select("_src"), "_src", "left_anti"))
    return accepted


def process_batch(spark: SparkSession, batch: DataFrame, batch_id: int, schema: T.StructType,
                  loaded: DataFrame, table_path: str, quarantine_path: str) -> None:
    """Type, check and route one micro-batch (idempotent per batch id)."""
    target = f"{table_path.rstrip('/')}/part-batch-{batch_id:09d}"
    rejected_target = f"{quarantine_path.rstrip('/')}/part-batch-{batch_id:09d}"
    if path_exists(spark, target) and path_exists(spark, rejected_target):
        return
    _, problems = typed_columns(batch, schema)
    problem_list = F.array_compact(F.array(*[
        F.when(p.isNotNull(), F.concat(F.lit(f.name + ":"), p))
        for f, p in zip(schema.fields, problems)]))
    rows = _key_columns(batch.withColumn(ORDER, F.monotonically_increasing_id())) \
        .withColumn("_problems", problem_list).cache()
    valid = rows.where((F.size("_problems") == 0) & ~_missing(F.col("record_id")))

    # Keys already loaded, or accepted by earlier batches (this batch's folder excluded).
    earlier = _accepted_so_far(spark, table_path, schema, exclude=target)
    taken_rid, taken_src = _taken_keys(loaded.unionByName(earlier) if earlier is not None
                                       else loaded, valid)
    fresh = valid.join(taken_rid, "_rid", "left_anti").join(taken_src, "_src", "left_anti")
    accepted = resolve_arrivals(fresh)
    acc_ids = accepted.select(ORDER)
    typed = typed_batch(accepted.join(acc_ids, ORDER, "left_semi"), schema)
    rejected = rows.join(acc_ids, ORDER, "left_anti")
    rejected = rejected.withColumn("problem", F.when(
        F.size("_problems") > 0, F.array_join("_problems", "; ")).otherwise(
        F.lit("duplicate_key")))
    _publish(spark, typed, target)
    _publish(spark, rejected.drop("_rid", "_src", "_problems"), rejected_target)
    rows.unpersist()


def _publish(spark: SparkSession, df: DataFrame, target: str) -> None:
    if path_exists(spark, target):
        return
    staging = f"{target}.staging"
    df.write.mode("overwrite").parquet(staging)
    if not rename_path(spark, staging, target):
        raise OSError(f"could not publish {staging} as {target}")


def _accepted_so_far(spark: SparkSession, table_path: str, schema: T.StructType,
                     exclude: str) -> DataFrame | None:
    if not path_exists(spark, table_path):
        return None
    from plaguecast.session import list_files
    parts = [f"{table_path.rstrip('/')}/{n}" for n, _, d in list_files(spark, table_path)
             if d and n.startswith("part-batch-") and not n.endswith(".staging")
             and f"{table_path.rstrip('/')}/{n}" != exclude]
    if not parts:
        return None
    return spark.read.schema(schema).parquet(*parts)


def file_stream(spark: SparkSession, path: str, schema: T.StructType,
                files_per_batch: int = 1) -> DataFrame:
    """Stream the Parquet files of a table folder; a single-file table is watched through
    its parent folder with a file-name filter."""
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
    clean = path.rstrip("/")
    if is_directory(spark, clean):
        return reader.parquet(clean)
    parent, name = clean.rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(parent)


def run_ingestion(spark: SparkSession, source_path: str, source_schema: T.StructType,
                  loaded: DataFrame, table_path: str, quarantine_path: str,
                  checkpoint_path: str, files_per_batch: int = 1, available_now: bool = True):
    """Start (or resume) the ingestion stream; returns the streaming query."""
    schema = loaded.schema
    stream = file_stream(spark, source_path, source_schema, files_per_batch)
    writer = (stream.writeStream
              .foreachBatch(lambda df, bid: process_batch(spark, df, bid, schema, loaded,
                                                          table_path, quarantine_path))
              .option("checkpointLocation", checkpoint_path))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def accepted_rows(spark: SparkSession, table_path: str, schema: T.StructType) -> DataFrame:
    parts = _accepted_so_far(spark, table_path, schema, exclude="")
    if parts is None:
        return spark.createDataFrame([], schema)
    return parts
