"""Whole-or-nothing table writes on file systems without transactions.

A table is a folder of Parquet parts.  New content is written to a fresh sibling folder
and only a finished write is made visible: a replace adds a numbered version, of which
readers take the last finished one; an append adds a finished part folder.  Readers never see half a write,
and a rerun after a crash leaves at most an unreferenced folder behind.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from plaguecast.session import list_files, path_exists, rename_path


def publish_replace(spark: SparkSession, df: DataFrame, table_path: str) -> str:
    """Write ``df`` as the new content of the table at ``table_path``; returns its folder.

    Every version is a numbered folder.  Spark marks a folder as finished at the very end of
    a write, and :func:`read_current` reads the last finished one, so a stop at any moment
    leaves the previous content in place.
    """
    number = max((int(name.split("-")[1]) for name in _versions(spark, table_path)), default=0) + 1
    target = f"{table_path.rstrip('/')}/version-{number:08d}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(target)
    return target


def read_current(spark: SparkSession, table_path: str) -> DataFrame:
    """The last finished version of a table written by :func:`publish_replace`."""
    for name in sorted(_versions(spark, table_path), reverse=True):
        if path_exists(spark, f"{table_path}/{name}/_SUCCESS"):
            return spark.read.parquet(f"{table_path}/{name}")
    raise FileNotFoundError(f"{table_path} has no finished version")


def _versions(spark: SparkSession, table_path: str) -> list[str]:
    if not path_exists(spark, table_path):
        return []
    return [name for name, _, folder in list_files(spark, table_path)
            if folder and name.startswith("version-")]


def publish_append(spark: SparkSession, df: DataFrame, table_path: str) -> str:
    """Add ``df`` to the table at ``table_path`` as one finished part folder.

    Parts are written under a staging name and renamed to ``part-batch-<id>`` inside the
    table folder once complete.  Read such a table with :func:`read_appended`.
    """
    batch = uuid.uuid4().hex[:12]
    staging = f"{table_path.rstrip('/')}.staging-{batch}"
    df.write.mode("errorifexists").parquet(staging)
    target = f"{table_path.rstrip('/')}/part-batch-{batch}"
    if not rename_path(spark, staging, target):
        raise OSError(f"could not publish {staging} into {table_path}")
    return target


def read_appended(spark: SparkSession, table_path: str, schema=None) -> DataFrame:
    """Read every finished part folder of an appendable table."""
    reader = spark.read.option("recursiveFileLookup", "true")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path)
