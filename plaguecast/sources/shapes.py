"""The slim yearly lot-shape snapshot: 13 scalar columns of the wide shape file, keyed by
(shape_year, environmental_lot_key).  Geometry text is never read."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plaguecast import recipe
from plaguecast.operators.constraints import ConstraintViolation, find_violations
from plaguecast.sources.publish import publish_replace, read_current

SLIM_COLUMNS = (
    "shape_year", "mill_code", "mill_name", "environmental_lot_key", "productivity_lot_key",
    "centroid_lon", "centroid_lat", "area_ha", "area_ha_dissolved", "perimeter_m",
    "perimeter_m_dissolved", "geometry_valid", "geometry_empty",
)
TEXT_COLUMNS = ("mill_code", "mill_name", "environmental_lot_key", "productivity_lot_key")
KEY = ("shape_year", "environmental_lot_key")


def keyable(lot_key: Column) -> Column:
    """Whether a shape row names a lot."""
    return lot_key.isNotNull() & ~lot_key.isin("", *recipe.UNKEYABLE_LOT_KEYS)


def slim_snapshot(shapes: DataFrame) -> DataFrame:
    """Project the 13 slim columns, turn empty text into NULL and drop unkeyable rows."""
    cols = [F.when(F.col(c) == "", F.lit(None).cast("string")).otherwise(F.col(c)).alias(c)
            if c in TEXT_COLUMNS else F.col(c) for c in SLIM_COLUMNS]
    return shapes.select(*cols).where(keyable(F.col("environmental_lot_key")))


def snapshot_violations(slim: DataFrame) -> DataFrame:
    return find_violations(slim, primary_key=KEY, not_null=("shape_year",))


def load_shape_snapshots(shapes: DataFrame) -> DataFrame:
    """Slim snapshot rows after checking the key; raises when the key or not-null check fails."""
    slim = slim_snapshot(shapes)
    bad = snapshot_violations(slim).limit(5).collect()
    if bad:
        raise ConstraintViolation("shape snapshot rejected", [r.asDict() for r in bad])
    return slim


def replace_snapshot_table(spark: SparkSession, shapes: DataFrame, table_path: str) -> dict:
    """Validate, then replace the snapshot table as a whole; nothing is written on a violation.

    Returns the post-load report: rows, distinct lot keys and the shape_year range.
    """
    slim = load_shape_snapshots(shapes)
    publish_replace(spark, slim, table_path)
    written = read_current(spark, table_path)
    r = written.agg(F.count(F.lit(1)).alias("rows"),
                    F.count_distinct("environmental_lot_key").alias("distinct_lot_keys"),
                    F.min("shape_year").alias("min_shape_year"),
                    F.max("shape_year").alias("max_shape_year")).first()
    return r.asDict()
