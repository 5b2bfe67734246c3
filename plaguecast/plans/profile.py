"""Profiles of the source tables, their lot keys and the field-sample eligibility funnel.

Each profile is one aggregate per table (a single scan, partial aggregation on every
task) or a distinct-then-top-k; only the tiny results reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plaguecast.functions.dates import parse_iso_date
from plaguecast.plans.spine import DUPLICATE_FLAG

DATE_NAME_PARTS = ("fecha", "date", "inicio", "cierre")
LOT_KEY_NAMES = ("lote", "cod_cg", "lot_id")

def date_like_column(df: DataFrame) -> str | None:
    """First column whose lower-case name contains a date-like word."""
    for f in df.schema.fields:
        if any(p in f.name.lower() for p in DATE_NAME_PARTS):
            return f.name
    return None


def lot_key_column(df: DataFrame) -> str | None:
    for f in df.schema.fields:
        if f.name in LOT_KEY_NAMES:
            return f.name
    return None


def _as_date(df: DataFrame, name: str):
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, T.DateType):
        return c
    if isinstance(dtype, T.StringType):
        return parse_iso_date(c, min_date=None)
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.to_date(c)
    return F.lit(None).cast("date")


def profile_table(name: str, df: DataFrame) -> DataFrame:
    """One profile row for one table."""
    dcol = date_like_column(df)
    kcol = lot_key_column(df)
    key = F.trim(F.col(kcol).cast("string")) if kcol else F.lit(None).cast("string")
    d = _as_date(df, dcol) if dcol else F.lit(None).cast("date")
    return df.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min(d).alias("date_min"), F.max(d).alias("date_max"),
        F.count_distinct(key).alias("distinct_lots"),
        F.min(F.length(key)).alias("key_len_min"), F.max(F.length(key)).alias("key_len_max"),
    ).select(
        F.lit(name).alias("table_name"), F.lit(len(df.columns)).cast("int").alias("column_count"),
        "row_count", F.lit(dcol).cast("string").alias("date_column"), "date_min", "date_max",
        F.lit(kcol).cast("string").alias("lot_key_column"),
        F.col("distinct_lots").cast("bigint").alias("distinct_lots"),
        F.col("key_len_min").cast("int").alias("key_len_min"),
        F.col("key_len_max").cast("int").alias("key_len_max"))


def profile_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """One profile row per table, in the given order."""
    parts = [profile_table(name, df) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def sample_lot_keys(samples: DataFrame, limit: int = 20) -> DataFrame:
    """The smallest distinct trimmed lot codes, alone and combined with the farm code."""
    lote = (samples.where(F.col("lote").isNotNull())
            .select(F.trim("lote").alias("lot_key")).distinct()
            .orderBy("lot_key").limit(limit))
    farm = (samples.where(F.col("lote").isNotNull() & F.col("codigo_finca").isNotNull())
            .select(F.concat(F.trim("codigo_finca"), F.lit("-"), F.trim("lote")).alias("lot_key"))
            .distinct().orderBy("lot_key").limit(limit))
    return _ranked(lote, "lote").unionByName(_ranked(farm, "farm_lot"))


def _ranked(df: DataFrame, kind: str) -> DataFrame:
    # At most ``limit`` rows remain after the top-k, so one ordered window here is cheap.
    w = Window.orderBy("lot_key")
    return df.select(F.lit(kind).alias("kind"), F.row_number().over(w).cast("int").alias("rank"),
                     "lot_key")


def eligibility_funnel(samples: DataFrame) -> DataFrame:
    """Total, non-repeated and ML-eligible sample counts with the sampling date range."""
    ninfas = F.col("ninfas_tallo")
    return samples.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(~F.col(DUPLICATE_FLAG)).alias("no_dup"),
        F.count_if(~F.col(DUPLICATE_FLAG) & ~F.col("flag_ninfas_posible_error_muestreo")
                   & ninfas.isNotNull() & ~F.isnan(ninfas)).alias("ml_eligible"),
        F.min("fecha").alias("date_min"), F.max("fecha").alias("date_max"))


def mill_lot_counts(samples: DataFrame) -> DataFrame:
    """Rows, distinct lot codes and distinct farm codes per mill (NULL mill is a group)."""
    return samples.groupBy("ingenio").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("lote").alias("distinct_lotes"),
        F.count_distinct("codigo_finca").alias("distinct_fincas"))


def approx_mill_lot_counts(samples: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows per mill with HyperLogLog++ estimates of distinct lots and farms.

    With ``rsd=0.01`` the standard error is about 1%, so estimates fall within the 5%
    bound with overwhelming probability; repeated values never change a sketch.
    """
    return samples.groupBy("ingenio").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("environmental_lot_key", rsd).alias("approx_distinct_lots"),
        F.approx_count_distinct("codigo_finca", rsd).alias("approx_distinct_farms"))


def key_overlap(left: DataFrame, left_column: str, right: DataFrame, right_table: str,
                right_column: str) -> DataFrame:
    """Distinct trimmed non-null keys on each side, matched exactly by a full outer join."""
    lk = (left.where(F.col(left_column).isNotNull())
          .select(F.trim(F.col(left_column).cast("string")).alias("k")).distinct()
          .withColumn("_l", F.lit(True)))
    rk = (right.where(F.col(right_column).isNotNull())
          .select(F.trim(F.col(right_column).cast("string")).alias("k")).distinct()
          .withColumn("_r", F.lit(True)))
    j = lk.join(rk, "k", "full")
    return j.agg(
        F.count_if(F.col("_l")).alias("left_keys"),
        F.count_if(F.col("_r")).alias("right_keys"),
        F.count_if(F.col("_l") & F.col("_r")).alias("exact_matches"),
        F.count_if(F.col("_l") & F.col("_r").isNull()).alias("left_only"),
        F.count_if(F.col("_r") & F.col("_l").isNull()).alias("right_only"),
    ).select(F.lit(left_column).alias("left_column"), F.lit(right_table).alias("right_table"),
             F.lit(right_column).alias("right_column"), "left_keys", "right_keys",
             "exact_matches", "left_only", "right_only")


def lot_key_overlap(samples: DataFrame, others: dict[str, DataFrame],
                    pairs: Sequence[tuple[str, str, str]]) -> DataFrame:
    """``key_overlap`` for each (left column, right table, right column) pair."""
    parts = [key_overlap(samples, lc, others[rt], rt, rc) for lc, rt, rc in pairs]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


SAMPLE_KEY_PAIRS = (
    ("lote", "lot_production", "lote"),
    ("lote", "lot_climate_pentads", "cod_cg"),
    ("productivity_lot_key", "lot_production", "lote"),
    ("environmental_lot_key", "lot_climate_pentads", "cod_cg"),
    ("environmental_lot_key", "lot_shapes", "environmental_lot_key"),
)
