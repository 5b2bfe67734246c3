"""Access to the source tables of a data folder, one Parquet file (or folder) per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SOURCE_TABLES = (
    "pest_samples", "pest_sample_batch", "lot_climate_pentads", "lot_production",
    "lot_shapes", "enso_outlook", "enso_monthly", "saved_scores",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one source table; column pruning and filters push down into the Parquet scan."""
    return spark.read.parquet(table_path(root, name))
