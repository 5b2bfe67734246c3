"""Column roles, validation, walk-forward folds, class weights and category vocabularies of a
training dataset under a :class:`plaguecast.recipe.RunSettings`.

Periods are compared as text.  Fold definitions come from the settings' period list (a
handful of values); every row-level computation stays distributed, and per-fold figures
are derived from one per-period aggregate joined to the small fold table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plaguecast.functions.columns import safe_ratio
from plaguecast.recipe import RunSettings

MISSING_LEVEL = "__MISSING__"
NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
                 T.DecimalType, T.BooleanType)


class DatasetError(ValueError):
    """A training dataset does not satisfy the run settings."""


@dataclass(frozen=True)
class FeatureRoles:
    id_column: str
    target_column: str
    period_column: str
    metadata: tuple[str, ...]
    categorical: tuple[str, ...]
    numeric: tuple[str, ...]

    @property
    def features(self) -> tuple[str, ...]:
        return self.categorical + self.numeric

    def role_of(self, column: str) -> str:
        if column == self.id_column:
            return "id"
        if column == self.target_column:
            return "target"
        if column == self.period_column:
            return "period"
        if column in self.metadata:
            return "metadata"
        if column in self.categorical:
            return "categorical"
        return "numeric" if column in self.numeric else "excluded"


def resolve_roles(schema: T.StructType, settings: RunSettings) -> FeatureRoles:
    """Every column not declared as id, target, period, metadata, excluded or categorical is
    a numeric feature; a non-numeric one among them is an error."""
    declared = {settings.id_column, settings.target_column, settings.period_column,
                *settings.metadata_columns, *settings.excluded_columns}
    categorical, numeric, bad = [], [], []
    for f in schema.fields:
        if f.name in declared:
            continue
        if f.name in settings.categorical_columns:
            categorical.append(f.name)
        elif isinstance(f.dataType, NUMERIC_TYPES):
            numeric.append(f.name)
        else:
            bad.append(f"{f.name} ({f.dataType.simpleString()})")
    if bad:
        raise DatasetError("undeclared non-numeric feature columns: " + ", ".join(bad))
    metadata = tuple(c for c in schema.names if c in settings.metadata_columns)
    return FeatureRoles(settings.id_column, settings.target_column, settings.period_column,
                        metadata, tuple(categorical), tuple(numeric))


def roles_table(ds: DataFrame, settings: RunSettings) -> DataFrame:
    roles = resolve_roles(ds.schema, settings)
    return ds.sparkSession.createDataFrame(
        [(c, roles.role_of(c)) for c in ds.columns], "column string, role string")


def period_text(settings: RunSettings):
    return F.col(settings.period_column).cast("string")


def train_rows(ds: DataFrame, settings: RunSettings) -> DataFrame:
    return ds.where(period_text(settings).isin(*settings.train_periods))


# ------------------------------------------------------------------ validation

VALIDATION_CHECKS = ("required_columns", "id_not_null", "id_unique", "target_present",
                     "target_binary", "periods_present")


def validation_report(ds: DataFrame, settings: RunSettings) -> DataFrame:
    """One row per check, in order; checks after the first failure are not run."""
    results: list[tuple[int, str, bool | None, str | None]] = []
    failed = False

    def record(name: str, run) -> None:
        nonlocal failed
        order = len(results) + 1
        if failed:
            results.append((order, name, None, None))
            return
        ok, detail = run()
        results.append((order, name, ok, None if ok else detail))
        failed = not ok

    idc, tgt = settings.id_column, settings.target_column
    labelled = list(settings.train_periods) + list(settings.evaluation_periods)

    def required():
        need = [idc, settings.period_column, tgt, *settings.categorical_columns,
                *settings.metadata_columns]
        missing = [c for c in need if c not in ds.columns]
        return not missing, f"missing required columns: {', '.join(missing)}"

    def id_not_null():
        n = ds.where(F.col(idc).isNull()).limit(1).count()
        return n == 0, f"{idc} has NULL values"

    def id_unique():
        dup = (ds.groupBy(idc).count().where(F.col("count") > 1).limit(5)
               .select(idc).collect())
        return not dup, (f"{idc} does not uniquely identify rows; repeated: "
                         + ", ".join(str(r[0]) for r in dup))

    def target_present():
        dtype = ds.schema[tgt].dataType
        if not isinstance(dtype, NUMERIC_TYPES):
            return False, f"target {tgt} is not numeric ({dtype.simpleString()})"
        n = (ds.where(period_text(settings).isin(*labelled) & F.col(tgt).isNull())
             .limit(1).count())
        return n == 0, f"target {tgt} is NULL on labelled periods"

    def target_binary():
        bad = (ds.where(period_text(settings).isin(*labelled)
                        & ~F.col(tgt).cast("double").isin(0.0, 1.0))
               .select(tgt).distinct().limit(5).collect())
        return not bad, f"target {tgt} has values outside 0/1: {[r[0] for r in bad]}"

    def periods_present():
        present = {r[0] for r in ds.select(period_text(settings)).distinct().collect()}
        missing = [p for p in labelled if p not in present]
        return not missing, f"requested periods without rows: {', '.join(missing)}"

    for name, fn in zip(VALIDATION_CHECKS, (required, id_not_null, id_unique, target_present,
                                            target_binary, periods_present)):
        record(name, fn)
    return ds.sparkSession.createDataFrame(
        results, "check_order int, check_name string, passed boolean, detail string")


def validate_dataset(ds: DataFrame, settings: RunSettings) -> None:
    """Raise :class:`DatasetError` at the first failed check."""
    for r in validation_report(ds, settings).collect():
        if r["passed"] is False:
            raise DatasetError(f"{r['check_name']}: {r['detail']}")


# ------------------------------------------------------------------ folds

@dataclass(frozen=True)
class Fold:
    number: int
    train_periods: tuple[str, ...]
    validation_period: str


def walk_forward_splits(periods: tuple[str, ...], min_train_periods: int = 1) -> list[Fold]:
    """Expanding windows in list order: fold i trains on the first i periods (i from
    ``min_train_periods``) and validates on the next."""
    folds = [Fold(i - min_train_periods + 1, tuple(periods[:i]), periods[i])
             for i in range(min_train_periods, len(periods))]
    if not folds:
        raise DatasetError("no walk-forward fold: too few training periods")
    return folds


def fold_table(spark, folds: list[Fold]) -> DataFrame:
    rows = []
    for f in folds:
        rows += [(f.number, p, "train") for p in f.train_periods]
        rows.append((f.number, f.validation_period, "validation"))
    return spark.createDataFrame(rows, "fold int, period string, role string")


def period_stats(ds: DataFrame, settings: RunSettings) -> DataFrame:
    """Rows, positives and negatives per period (as text)."""
    y = F.col(settings.target_column)
    return (ds.groupBy(period_text(settings).alias("period"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.coalesce(F.sum(y), F.lit(0)).cast("bigint").alias("positives"),
                 F.count_if(y == 0).alias("negatives")))


def walk_forward_folds(ds: DataFrame, settings: RunSettings) -> DataFrame:
    """One row per fold and period with its role and row count; fails on an empty side."""
    folds = walk_forward_splits(settings.train_periods, settings.min_train_periods)
    table = fold_table(ds.sparkSession, folds)
    out = (table.join(period_stats(ds, settings).select("period", "rows"), "period", "left")
           .select("fold", "period", "role",
                   F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows")))
    empty = (out.groupBy("fold", "role").agg(F.sum("rows").alias("n"))
             .where(F.col("n") == 0).limit(1).collect())
    if empty:
        raise DatasetError(f"fold {empty[0]['fold']} has no {empty[0]['role']} rows")
    return out


def fold_diagnostics(ds: DataFrame, settings: RunSettings) -> DataFrame:
    folds = walk_forward_splits(settings.train_periods, settings.min_train_periods)
    table = fold_table(ds.sparkSession, folds)
    stats = table.join(period_stats(ds, settings), "period", "left").na.fill(
        0, ["rows", "positives", "negatives"])
    side = stats.groupBy("fold").agg(*[
        F.sum(F.when(F.col("role") == role, F.col(c))).cast("bigint").alias(f"{role}_{c}")
        for role in ("train", "validation") for c in ("rows", "positives", "negatives")])
    spark = ds.sparkSession
    meta = spark.createDataFrame([(f.number, ",".join(f.train_periods), f.validation_period)
                                  for f in folds],
                                 "fold int, train_periods string, validation_period string")
    out = meta.join(side, "fold", "left")
    return out.select(
        "fold", "train_periods", "validation_period",
        "train_rows", "train_positives",
        safe_ratio(F.col("train_positives"), F.col("train_rows")).alias("train_positive_rate"),
        "validation_rows", "validation_positives",
        safe_ratio(F.col("validation_positives"), F.col("validation_rows"))
        .alias("validation_positive_rate"),
        ((F.col("train_positives") > 0) & (F.col("train_negatives") > 0))
        .alias("viable_two_class_train"),
        ((F.col("validation_positives") > 0) & (F.col("validation_negatives") > 0))
        .alias("viable_two_class_validation"))


def fit_periods(settings: RunSettings) -> list[tuple[str, tuple[str, ...], tuple[str, ...]]]:
    """(fit name, fitting periods, scored periods) of every fold fit and the final fit."""
    folds = walk_forward_splits(settings.train_periods, settings.min_train_periods)
    fits = [(f"fold_{f.number}", f.train_periods, (f.validation_period,)) for f in folds]
    fits.append(("final", tuple(settings.train_periods), tuple(settings.evaluation_periods)))
    return fits


def class_weights(ds: DataFrame, settings: RunSettings) -> DataFrame:
    """Balanced weights n / (2 n_class) per fit and class, from fitting rows only."""
    spark = ds.sparkSession
    schema = "fit string, label_class int, rows bigint, weight double"
    if settings.class_weight_mode == "none":
        return spark.createDataFrame([], schema)
    membership = spark.createDataFrame(
        [(name, p) for name, fit, _ in fit_periods(settings) for p in fit],
        "fit string, period string")
    stats = period_stats(ds, settings)
    per_fit = (membership.join(stats, "period")
               .groupBy("fit").agg(F.sum("positives").alias("pos"),
                                   F.sum("negatives").alias("neg")))
    both = per_fit.where((F.col("pos") > 0) & (F.col("neg") > 0))
    n = F.col("pos") + F.col("neg")
    return both.select("fit", F.explode(F.array(
        F.struct(F.lit(0).alias("label_class"), F.col("neg").alias("rows"),
                 (n / (2.0 * F.col("neg"))).alias("weight")),
        F.struct(F.lit(1).alias("label_class"), F.col("pos").alias("rows"),
                 (n / (2.0 * F.col("pos"))).alias("weight")))).alias("w")
    ).select("fit", F.col("w.label_class").alias("label_class"),
             F.col("w.rows").cast("bigint").alias("rows"), F.col("w.weight").alias("weight"))


def category_text(column: str):
    """A categorical value as text (integers keep their digits), NULL as the missing level."""
    return F.coalesce(F.col(column).cast("string"), F.lit(MISSING_LEVEL))


def category_vocabulary(ds: DataFrame, settings: RunSettings) -> DataFrame:
    """Distinct levels per fit and categorical feature over its fitting and scored rows."""
    spark = ds.sparkSession
    membership = spark.createDataFrame(
        [(name, p) for name, fit, scored in fit_periods(settings) for p in (*fit, *scored)],
        "fit string, period string")
    levels = ds.select(period_text(settings).alias("period"), F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), category_text(c).alias("level"))
        for c in settings.categorical_columns])).alias("l")).select(
        "period", "l.feature", "l.level").distinct()
    return membership.join(levels, "period").select("fit", "feature", "level").distinct()
