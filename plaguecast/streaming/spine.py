"""A label spine kept up to date while field samples arrive as a stream.

The spine's aggregation runs as a Structured Streaming stateful aggregation: each
(lot_key, year) group's partial aggregates live in the state store, so a lot-year whose
samples arrive late, after later years, is still updated, and a restart from the
checkpoint resumes the state without counting any row twice.  Each micro-batch writes only
the lot-years that it changed; readers take the latest version of each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plaguecast.plans.features import SPINE_KEY
from plaguecast.plans.spine import label_spine
from plaguecast.session import list_files, path_exists, rename_path
from plaguecast.streaming.field_samples import file_stream


_BATCH = "_batch"


def publish_changes(spark: SparkSession, changed: DataFrame, table_path: str, batch_id: int) -> None:
    """Write the lot-years that one batch changed as a finished folder (idempotent per batch)."""
    target = f"{table_path.rstrip('/')}/changes-{batch_id:09d}"
    if path_exists(spark, target):
        return
    staging = f"{target}.staging"
    changed.withColumn(_BATCH, F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(staging)
    if not rename_path(spark, staging, target):
        raise OSError(f"could not publish {staging} as {target}")


def latest_spine(spark: SparkSession, table_path: str) -> DataFrame | None:
    """The spine after all finished batches, or None before the first one."""
    if not path_exists(spark, table_path):
        return None
    parts = [f"{table_path.rstrip('/')}/{name}" for name, _, folder in list_files(spark, table_path)
             if folder and name.startswith("changes-") and not name.endswith(".staging")]
    if not parts:
        return None
    changes = spark.read.parquet(*parts)
    columns = [name for name in changes.columns if name != _BATCH]
    return changes.groupBy(*SPINE_KEY).agg(F.max_by(F.struct(*columns), _BATCH).alias("row")).select("row.*")


def run_spine_stream(spark: SparkSession, source_path: str, source_schema: T.StructType,
                     table_path: str, checkpoint_path: str, files_per_batch: int = 1,
                     available_now: bool = True):
    """Start (or resume) the streaming spine over sample files under ``source_path``."""
    samples = file_stream(spark, source_path, source_schema, files_per_batch)
    spine = label_spine(samples)
    writer = (spine.writeStream.outputMode("update")
              .foreachBatch(lambda df, bid: publish_changes(spark, df, table_path, bid))
              .option("checkpointLocation", checkpoint_path))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
