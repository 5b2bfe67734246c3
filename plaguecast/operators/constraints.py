"""Primary-key, composite-unique and not-null checks, reported as a violations table.

Each check is a grouped count (map-side combined) or a single conditional count, so the
whole table is checked in one pass per key without collecting rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class ConstraintViolation(Exception):
    """A load was refused because its rows break a declared constraint."""

    def __init__(self, message: str, violations: list[dict] | None = None):
        self.violations = violations or []
        super().__init__(f"{message}: {self.violations}" if self.violations else message)


VIOLATION_SCHEMA = "constraint_name string, column string, key_value string, rows bigint"


def _key_text(cols: Sequence[str]):
    parts = [F.col(c).cast("string") for c in cols]
    return parts[0] if len(parts) == 1 else F.concat_ws("|", *parts)


def find_violations(df: DataFrame, *, primary_key: Sequence[str] = (),
                    unique: dict[str, Sequence[str]] | None = None,
                    not_null: Sequence[str] = ()) -> DataFrame:
    """Rows (constraint_name, column, key_value, rows) for every broken constraint.

    The primary key must be unique and, column by column, not null; each entry of
    ``unique`` names a composite key that must be unique.  Keys compare exactly.  An
    empty result is a pass.
    """
    spark = df.sparkSession
    parts = []
    keys = []
    if primary_key:
        keys.append(("primary_key", tuple(primary_key)))
    for name, cols in (unique or {}).items():
        keys.append((name, tuple(cols)))
    for name, cols in keys:
        parts.append(
            df.groupBy(*cols).count().where(F.col("count") > 1)
            .select(F.lit(name).alias("constraint_name"),
                    F.lit(None).cast("string").alias("column"),
                    _key_text(cols).alias("key_value"),
                    F.col("count").cast("bigint").alias("rows")))
    checked = list(dict.fromkeys(list(primary_key) + list(not_null)))
    if checked:
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in checked])
        stack = counts.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column"), F.col(c).cast("bigint").alias("rows"))
            for c in checked])).alias("s"))
        parts.append(stack.where(F.col("s.rows") > 0).select(
            F.lit("not_null").alias("constraint_name"), F.col("s.column").alias("column"),
            F.lit(None).cast("string").alias("key_value"), F.col("s.rows").alias("rows")))
    if not parts:
        return spark.createDataFrame([], VIOLATION_SCHEMA)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
