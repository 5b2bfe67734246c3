"""As-of lookup: for each probe, the latest record of the same key at or before its time.

Spark has no as-of join, and an inequality join plans as a nested loop.  This operator
first reduces the records to the latest one per (key, period) with a map-side
combinable ``max_by``, so a key holding many records shrinks to one row per period
before the shuffle.  Probes and reduced records are then unioned and a single window
per key carries the latest record forward.  Records sort before probes of the same
period, so the cutoff is inclusive.  The record travels as one struct, so NULL
attributes of the chosen record stay NULL instead of being filled from older records.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def asof_latest(probes: DataFrame, records: DataFrame, *, probe_key: str, probe_period: str,
                record_key: Column, record_period: Column, record_order: Sequence[Column],
                values: dict[str, Column], found_column: str) -> DataFrame:
    """Attach to every (probe_key, probe_period) row the latest matching record's values.

    ``record_period`` is the first probe period a record serves; a record serves every
    probe period at or after it.  Among records of one key and period, the greatest
    ``record_order`` wins.  Returns the probe key and period, the ``values`` columns (NULL
    without a match) and ``found_column``.
    """
    value_struct = F.struct(*[v.alias(k) for k, v in values.items()])
    reduced = (records
               .select(record_key.alias("_k"), record_period.alias("_t"),
                       F.struct(*[c.alias(f"_o{i}") for i, c in enumerate(record_order)])
                       .alias("_ord"),
                       value_struct.alias("_rec"))
               .where(F.col("_k").isNotNull() & F.col("_t").isNotNull())
               .groupBy("_k", "_t")
               .agg(F.max_by("_rec", "_ord").alias("_rec")))
    rec_type = reduced.schema["_rec"].dataType
    probe_rows = probes.select(F.col(probe_key).alias("_k"), F.col(probe_period).alias("_t"),
                               F.lit(1).alias("_probe"),
                               F.lit(None).cast(rec_type).alias("_rec"))
    rec_rows = reduced.select("_k", "_t", F.lit(0).alias("_probe"), "_rec")
    w = (Window.partitionBy("_k").orderBy("_t", "_probe")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    carried = (probe_rows.unionByName(rec_rows)
               .withColumn("_hit", F.last("_rec", ignorenulls=True).over(w))
               .where(F.col("_probe") == 1))
    return carried.select(
        F.col("_k").alias(probe_key), F.col("_t").alias(probe_period),
        *[F.col(f"_hit.{k}").alias(k) for k in values],
        F.col("_hit").isNotNull().alias(found_column))
