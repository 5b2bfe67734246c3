"""Typed, checked, whole-or-nothing loading of field-sample deliveries.

A delivery is a table of text columns named like the loaded sample table.  Every value
is checked against the type the loaded table declares; keys are checked within the
delivery and against the loaded table.  All checks run as column expressions and
semi-joins in one distributed plan; only the outcome (any violation or not) reaches
the driver before the append.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plaguecast.operators.constraints import find_violations
from plaguecast.session import materialize
from plaguecast.sources.publish import publish_append, read_appended

# Text that stands for a missing value in a delivery (besides empty text).
MISSING_TOKENS = (
    "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "-NaN", "-nan", "None", "<NA>", "#N/A",
    "#N/A N/A", "#NA", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)
UUID_PATTERN = r"^[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
TIMESTAMP_OFFSET_PATTERN = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?"
                            r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)$")

SOURCE_KEY = ("source_file", "source_sheet", "source_row")
# Columns of the loaded table that never hold NULL (flags become false when missing).
REQUIRED_COLUMNS = (
    "record_id", "source_file", "source_sheet", "source_row", "lote_candidato_repeticiones",
    "dedupe_fingerprint", "observation_key", "cleaning_version", "ingested_at_utc",
    "qa_flag_count", "qa_status",
)

VIOLATION_COLUMNS = ("record_id", "source_file", "source_sheet", "source_row", "column", "problem")


def flag_columns(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields if f.name.startswith("flag_")]


def sample_table_violations(samples: DataFrame) -> DataFrame:
    """Primary-key, source-unique and not-null violations of the loaded sample table."""
    not_null = list(SOURCE_KEY) + list(REQUIRED_COLUMNS[4:]) + flag_columns(samples.schema)
    return find_violations(samples, primary_key=("record_id",),
                           unique={"source_unique": SOURCE_KEY}, not_null=not_null)


def _missing(text: Column) -> Column:
    return text.isNull() | (text == "") | text.isin(*MISSING_TOKENS)


def _parsed(name: str, dtype: T.DataType, text: Column) -> tuple[Column, Column]:
    """(typed value, parse ok) for a present value of a declared type."""
    t = F.trim(text)
    if name == "record_id":
        return t, t.rlike(UUID_PATTERN)
    if isinstance(dtype, (T.IntegerType, T.LongType, T.ShortType)):
        v = t.try_cast(dtype)
        return v, t.rlike(INTEGER_PATTERN) & v.isNotNull()
    if isinstance(dtype, (T.DoubleType, T.FloatType, T.DecimalType)):
        v = t.try_cast(dtype)
        return v, t.rlike(DECIMAL_PATTERN) & v.isNotNull()
    if isinstance(dtype, T.DateType):
        v = F.try_to_date(t, "yyyy-MM-dd")
        return v, t.rlike(DATE_PATTERN) & v.isNotNull()
    if isinstance(dtype, T.BooleanType):
        low = F.lower(t)
        return low == "true", low.isin("true", "false")
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        v = t.try_cast(dtype)
        return v, t.rlike(TIMESTAMP_OFFSET_PATTERN) & v.isNotNull()
    return text, F.lit(True)


def typed_columns(batch: DataFrame, schema: T.StructType) -> tuple[list[Column], list[Column]]:
    """Typed value expressions and per-column problem expressions for a text delivery."""
    absent = [f.name for f in schema.fields if f.name not in batch.columns]
    if absent:
        raise ValueError(f"the delivery lacks the columns {', '.join(absent)}")
    flags = set(flag_columns(schema))
    values, problems = [], []
    for f in schema.fields:
        text = F.col(f.name)
        missing = _missing(text)
        value, ok = _parsed(f.name, f.dataType, text)
        if f.name in flags:
            values.append(F.when(missing, F.lit(False)).otherwise(value).alias(f.name))
            problems.append(F.when(~missing & ~ok, F.lit("bad_value")).alias(f.name))
            continue
        values.append(F.when(missing, F.lit(None).cast(f.dataType))
                      .otherwise(value.cast(f.dataType)).alias(f.name))
        problem = F.when(~missing & ~ok, F.lit("bad_value"))
        if f.name in REQUIRED_COLUMNS:
            problem = F.when(missing, F.lit("missing_required")).otherwise(problem)
        problems.append(problem.alias(f.name))
    return values, problems


def value_problems(schema: T.StructType, problems: list[Column]) -> Column:
    """The problems of one delivered row, each with its column."""
    return F.array_compact(F.array(*[
        F.when(p.isNotNull(), F.struct(F.lit(f.name).alias("column"), p.alias("problem")))
        for f, p in zip(schema.fields, problems)]))


def typed_batch(batch: DataFrame, schema: T.StructType) -> DataFrame:
    """The delivery cast to the loaded table's schema; missing flags are false."""
    values, _ = typed_columns(batch, schema)
    return batch.select(*values)


def _batch_keys(batch: DataFrame) -> DataFrame:
    rid = F.lower(F.trim(F.col("record_id")))
    srow = F.trim(F.col("source_row"))
    return batch.select(
        *[F.col(c).cast("string").alias(f"_raw_{c}") for c in VIOLATION_COLUMNS[:4]],
        F.when(~_missing(F.col("record_id")), rid).alias("_rid"),
        F.col("source_file").alias("_sf"), F.col("source_sheet").alias("_ss"),
        F.when(srow.rlike(INTEGER_PATTERN), srow.try_cast("int")).alias("_sr"))


def batch_violations(batch: DataFrame, loaded: DataFrame) -> DataFrame:
    """One row per problem of a delivery: bad or missing values and repeated keys.

    A key is repeated when it occurs twice in the delivery or already in the loaded
    table; every delivery row involved is reported.  Record ids compare without case.
    """
    schema = loaded.schema
    _, problems = typed_columns(batch, schema)
    ident = [F.col(c).cast("string").alias(f"_raw_{c}") for c in VIOLATION_COLUMNS[:4]]
    value_rows = (batch.select(*ident, F.explode(value_problems(schema, problems)).alias("v"))
                  .select(*[F.col(f"_raw_{c}").alias(c) for c in VIOLATION_COLUMNS[:4]],
                          F.col("v.column").alias("column"), F.col("v.problem").alias("problem")))

    keys = _batch_keys(batch)
    # Keys used more than once inside the delivery.
    rid_twice = (keys.where(F.col("_rid").isNotNull()).groupBy("_rid").count()
                 .where("count > 1").select("_rid"))
    src_twice = (keys.where(F.col("_sf").isNotNull() & F.col("_ss").isNotNull()
                            & F.col("_sr").isNotNull())
                 .groupBy("_sf", "_ss", "_sr").count().where("count > 1")
                 .select("_sf", "_ss", "_sr"))
    # Keys already loaded: the loaded table is semi-joined to the delivery's keys, so
    # only matching keys leave the scan of the large side.
    loaded_rid = (loaded.select(F.lower(F.trim("record_id")).alias("_rid"))
                  .join(keys.select("_rid").distinct(), "_rid", "left_semi").distinct())
    loaded_src = (loaded.select(F.col("source_file").alias("_sf"),
                                F.col("source_sheet").alias("_ss"),
                                F.col("source_row").cast("int").alias("_sr"))
                  .join(keys.select("_sf", "_ss", "_sr").distinct(), ["_sf", "_ss", "_sr"],
                        "left_semi").distinct())
    dup_rid = keys.join(rid_twice.unionByName(loaded_rid).distinct(), "_rid", "left_semi")
    dup_src = keys.join(src_twice.unionByName(loaded_src).distinct(), ["_sf", "_ss", "_sr"],
                        "left_semi")

    def key_rows(df: DataFrame, problem: str) -> DataFrame:
        return df.select(*[F.col(f"_raw_{c}").alias(c) for c in VIOLATION_COLUMNS[:4]],
                         F.lit(None).cast("string").alias("column"),
                         F.lit(problem).alias("problem"))

    return (value_rows.unionByName(key_rows(dup_rid, "duplicate_record_id"))
            .unionByName(key_rows(dup_src, "duplicate_source_row")))


def load_batch(spark: SparkSession, batch: DataFrame, table_path: str,
               loaded: DataFrame | None = None) -> tuple[DataFrame | None, dict]:
    """Append a delivery to the sample table at ``table_path`` only if it has no violation.

    Returns ``(violations, report)``.  With violations nothing is written and the
    violations are returned.  Otherwise the typed delivery is appended as one finished part
    and the report gives total, usable and ML-view rows of the table afterwards.  ``loaded``
    names the rows loaded so far, if the table's earlier parts lie elsewhere.
    """
    loaded = loaded if loaded is not None else read_appended(spark, table_path)
    violations = materialize(batch_violations(batch, loaded))
    if not violations.isEmpty():
        return violations, {"appended_rows": 0}
    typed = typed_batch(batch, loaded.schema)
    part = spark.read.schema(typed.schema).parquet(publish_append(spark, typed, table_path))
    return None, {"appended_rows": part.count(), **view_counts(loaded.unionByName(part))}


def view_counts(samples: DataFrame) -> dict:
    """Rows of the table, of the usable view and of the ML view, in one pass."""
    usable = F.col("flag_duplicado_exacto") == F.lit(False)
    ninfas = F.col("ninfas_tallo")
    ml = usable & ~F.col("flag_ninfas_posible_error_muestreo") & ninfas.isNotNull() \
        & ~F.isnan(ninfas)
    r = samples.agg(F.count(F.lit(1)).alias("total_rows"),
                    F.count_if(usable).alias("usable_rows"),
                    F.count_if(ml).alias("ml_rows")).first()
    return r.asDict()
