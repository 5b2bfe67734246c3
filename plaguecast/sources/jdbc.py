"""Relational databases as a source and a sink, through Spark's JDBC data source.

Reads are split into ``num_partitions`` range queries on a numeric or date column, so
executors fetch in parallel instead of one connection pulling the whole result.  Writes
use batched inserts from every partition (the bulk-load path of most drivers); the
number of concurrent connections is bounded by repartitioning first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_query(spark: SparkSession, url: str, query: str, *, properties: dict | None = None,
               partition_column: str | None = None, lower_bound=None, upper_bound=None,
               num_partitions: int = 8, fetch_size: int = 10_000) -> DataFrame:
    """Rows of ``query`` (a SELECT statement) read from the database at ``url``.

    With ``partition_column`` and its bounds, the query runs as ``num_partitions``
    parallel range scans; bounds only shape the split, no row is filtered out.
    """
    reader = spark.read.format("jdbc").option("url", url).option("fetchsize", fetch_size)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is None:
        return reader.option("query", query).load()
    return (reader.option("dbtable", f"({query}) AS source_query")
            .option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
            .option("numPartitions", num_partitions).load())


def write_table(df: DataFrame, url: str, table: str, *, properties: dict | None = None,
                mode: str = "append", batch_size: int = 10_000,
                max_connections: int = 8, truncate: bool = False) -> None:
    """Bulk-load ``df`` into ``table`` with batched inserts over at most
    ``max_connections`` connections.  ``mode="overwrite"`` with ``truncate=True`` keeps
    the table definition and its constraints."""
    writer = (df.coalesce(max_connections).write.format("jdbc").option("url", url)
              .option("dbtable", table).option("batchsize", batch_size)
              .option("truncate", str(truncate).lower()).mode(mode))
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()
