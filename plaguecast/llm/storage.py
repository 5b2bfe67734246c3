"""Intermediate tables in the folder that the whole cluster shares."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plaguecast.session import new_work_path

#: Rows may hold whole blocks of a corpus, so row groups are small and their size is checked
#: from the first row on: writers buffer, and readers load, one row group at a time.
_WIDE_ROWS = {"parquet.block.size": 16 << 20, "parquet.page.size.row.check.min": 1}


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once under ``spark.checkpoint.dir`` and read it back.

    Later steps then read files instead of repeating the work, also after an executor is
    lost, and the planner knows the table's true size.
    """
    path = new_work_path(df.sparkSession, label)
    df.write.options(**_WIDE_ROWS).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, column: str, label: str) -> DataFrame:
    """Store ``df`` with a unique number for each row, repeated rows included."""
    return stored(df.withColumn(column, F.monotonically_increasing_id()), label)
