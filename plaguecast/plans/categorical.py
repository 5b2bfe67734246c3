"""Categorical quality assurance: summaries, commonest and rare levels, spelling collisions
and drift by year.

Columns are unpivoted into one (column, value) table and reduced to level counts with a
map-side combined aggregate, so every report below works on distinct levels, not rows.
Top-k and variant lists use windows partitioned by column (or code) and keep a bounded
number of entries; no group is collected whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plaguecast.functions.columns import safe_ratio
from plaguecast.functions.text import with_normalized

RARE_LIMIT = 5
TOP_K = 25
VARIANT_LIMIT = 25


def as_text_long(ds: DataFrame, columns: Sequence[str], extra: Sequence[str] = ()) -> DataFrame:
    """(column, value) rows with every value read as text; NULL stays NULL."""
    return ds.select(*extra, F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value"))
        for c in columns])).alias("_c")).select(*extra, "_c.column", "_c.value")


def level_counts(ds: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows per (column, value), NULL being a value of its own."""
    return as_text_long(ds, columns).groupBy("column", "value").agg(
        F.count(F.lit(1)).alias("count"))


def _dtype_names(ds: DataFrame, columns: Sequence[str]) -> DataFrame:
    types = {f.name: f.dataType.simpleString() for f in ds.schema.fields}
    return ds.sparkSession.createDataFrame([(c, types[c]) for c in columns],
                                           "column string, dtype string")


def categorical_summary(ds: DataFrame, columns: Sequence[str],
                        rare_limit: int = RARE_LIMIT) -> DataFrame:
    """Per column: type, rows, missing, cardinality, rare levels and the top value.

    The top value is the commonest with NULL counted as a value; count ties go to the
    smaller value, NULL after all values.
    """
    counts = level_counts(ds, columns)
    v, n = F.col("value"), F.col("count")
    summary = counts.groupBy("column").agg(
        F.sum(n).alias("rows"),
        F.coalesce(F.sum(F.when(v.isNull(), n)), F.lit(0)).alias("missing"),
        F.count(v).alias("cardinality"),
        F.count_if(v.isNotNull() & (n <= rare_limit)).alias("rare_level_count"),
        F.coalesce(F.sum(F.when(v.isNotNull() & (n <= rare_limit), n)), F.lit(0))
        .alias("rare_row_count"),
        F.min_by(F.struct(v.alias("top_value"), n.alias("top_count")),
                 F.struct((-n).alias("k"), v.isNull().alias("nul"), v.alias("val")))
        .alias("_top"))
    out = _dtype_names(ds, columns).join(summary, "column", "left")
    return out.select(
        "column", "dtype", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.col("missing"), F.lit(0)).cast("bigint").alias("missing"),
        safe_ratio(F.col("missing"), F.col("rows")).alias("missing_rate"),
        F.coalesce(F.col("cardinality"), F.lit(0)).cast("bigint").alias("cardinality"),
        F.coalesce(F.col("rare_level_count"), F.lit(0)).cast("bigint").alias("rare_level_count"),
        F.coalesce(F.col("rare_row_count"), F.lit(0)).cast("bigint").alias("rare_row_count"),
        F.col("_top.top_value").alias("top_value"),
        F.col("_top.top_count").cast("bigint").alias("top_count"),
        safe_ratio(F.col("_top.top_count"), F.col("rows")).alias("top_rate"))


def rare_levels(ds: DataFrame, columns: Sequence[str], limit: int = RARE_LIMIT) -> DataFrame:
    """Non-null levels seen at most ``limit`` times."""
    return (level_counts(ds, columns)
            .where(F.col("value").isNotNull() & (F.col("count") <= limit))
            .select("column", "value", F.col("count").cast("bigint").alias("count")))


def top_values(ds: DataFrame, columns: Sequence[str], k: int = TOP_K) -> DataFrame:
    """The ``k`` commonest values per column (NULL is a value, ordered after the others)."""
    counts = level_counts(ds, columns)
    # With the rank as the only window column, every task passes on its own first k alone.
    by_count = Window.partitionBy("column").orderBy(F.col("count").desc(),
                                                    F.col("value").asc_nulls_last())
    first = counts.withColumn("rank", F.row_number().over(by_count)).where(F.col("rank") <= k)
    rows = counts.groupBy("column").agg(F.sum("count").alias("_rows"))
    return first.join(rows, "column").select(
        "column", F.col("rank").cast("int").alias("rank"), "value",
        F.col("count").cast("bigint").alias("count"),
        safe_ratio(F.col("count"), F.col("_rows")).alias("rate"))


def category_normalization(ds: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Each column's distinct non-null values with their normalized code."""
    distinct = as_text_long(ds, columns).where(F.col("value").isNotNull()).distinct()
    return with_normalized(distinct, "value", "normalized").select("column", "value",
                                                                   "normalized")


def normalization_collisions(ds: DataFrame, columns: Sequence[str],
                             variant_limit: int = VARIANT_LIMIT) -> DataFrame:
    """Codes reached by more than one distinct spelling, with the first spellings listed."""
    norm = category_normalization(ds, columns).where(F.col("normalized").isNotNull())
    w = Window.partitionBy("column", "normalized").orderBy("value")
    ranked = norm.select("column", "normalized", "value", F.row_number().over(w).alias("_i"))
    return (ranked.groupBy("column", F.col("normalized").alias("normalized_value"))
            .agg(F.count(F.lit(1)).alias("variant_count"),
                 F.array_join(F.transform(
                     F.array_sort(F.collect_list(F.when(F.col("_i") <= variant_limit,
                                                        F.struct("_i", "value")))),
                     lambda s: s["value"]), " | ").alias("variants"))
            .where(F.col("variant_count") > 1))


def categorical_drift(ds: DataFrame, columns: Sequence[str],
                      period: str = "target_rainy_year") -> DataFrame:
    """Rows, missing values and non-null cardinality per column and period."""
    long = as_text_long(ds, columns, extra=[period])
    return long.groupBy("column", period).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("value").isNull()).alias("missing"),
        F.count_distinct("value").alias("cardinality"))


def write_categorical_reports(ds: DataFrame, columns: Sequence[str], folder: str) -> DataFrame:
    """Write every report of this module as a table under ``folder``; return the summary.

    The summary is sorted by cardinality, then by missing rate, both descending.
    """
    reports = {
        "summary": categorical_summary(ds, columns).orderBy(F.desc("cardinality"),
                                                            F.desc("missing_rate")),
        "top_values": top_values(ds, columns),
        "rare_levels": rare_levels(ds, columns),
        "normalization_collisions": normalization_collisions(ds, columns),
        "categorical_drift": categorical_drift(ds, columns),
    }
    for name, report in reports.items():
        report.write.parquet(f"{folder}/{name}")
    return ds.sparkSession.read.parquet(f"{folder}/summary").orderBy(
        F.desc("cardinality"), F.desc("missing_rate"))
