"""Drift of the model's features between the training years and each evaluation year."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plaguecast.functions.columns import finite_or_null, safe_ratio
from plaguecast.operators.running_totals import running_totals
from plaguecast.plans.training_data import period_text, resolve_roles
from plaguecast.recipe import RunSettings

_DECIMALS = 6


def feature_drift(ds: DataFrame, settings: RunSettings) -> DataFrame:
    """Missing rates and distance of distributions per feature and evaluation period.

    For numeric features (booleans as 0 and 1) ``drift`` is the largest difference between the
    cumulative shares of both sides, for categorical ones half the summed difference of the
    levels' shares.  It is null when a side has no values.  Periods without rows are left out.
    """
    roles = resolve_roles(ds.schema, settings)
    period = period_text(settings)
    side = F.when(period.isin(*settings.evaluation_periods), period.cast("int"))
    used = ds.where(period.isin(*settings.train_periods, *settings.evaluation_periods))
    none = F.lit(None)
    cells = [F.struct(F.lit(c).alias("feature"), F.lit("numeric").alias("role"),
                      F.round(finite_or_null(c), _DECIMALS).alias("number"),
                      none.cast("string").alias("level")) for c in roles.numeric]
    cells += [F.struct(F.lit(c).alias("feature"), F.lit("categorical").alias("role"),
                       none.cast("double").alias("number"),
                       F.col(c).cast("string").alias("level")) for c in roles.categorical]
    counts = (used.select(side.alias("side"), F.explode(F.array(*cells)).alias("cell"))
              .groupBy("side", "cell.feature", "cell.role", "cell.number", "cell.level")
              .agg(F.count(F.lit(1)).alias("rows")))
    known = F.col("number").isNotNull() | F.col("level").isNotNull()
    sizes = counts.groupBy("side", "feature", "role").agg(
        F.sum("rows").alias("rows"), F.sum(F.when(known, F.col("rows")).otherwise(0)).alias("known"))
    trained = sizes.where("side IS NULL").select(
        "feature", F.col("rows").alias("train_rows"), F.col("known").alias("train_known"))
    sides = sizes.where("side IS NOT NULL").join(trained, "feature", "left")

    # Every value once for each evaluation period, with its rows on both sides.
    periods = F.array(*[F.lit(int(p)) for p in settings.evaluation_periods])
    both = (counts.where(known)
            .withColumn("period", F.explode(F.when(F.col("side").isNull(), periods)
                                            .otherwise(F.array("side"))))
            .groupBy("feature", "period", "number", "level").agg(
                F.sum(F.when(F.col("side").isNull(), F.col("rows")).otherwise(0)).alias("train"),
                F.sum(F.when(F.col("side").isNotNull(), F.col("rows")).otherwise(0)).alias("now")))
    numeric = running_totals(both.where("number IS NOT NULL").drop("level"),
                             ["feature", "period"], "number", ["train", "now"])
    ahead = F.abs(safe_ratio(F.col("train_before") + F.col("train"), F.col("train_total"))
                  - safe_ratio(F.col("now_before") + F.col("now"), F.col("now_total")))
    apart = numeric.groupBy("feature", "period").agg(F.max(ahead).alias("drift"))
    levels = (both.where("level IS NOT NULL")
              .join(sides.select("feature", F.col("side").alias("period"), "known", "train_known"),
                    ["feature", "period"])
              .groupBy("feature", "period").agg((F.sum(F.abs(
                  safe_ratio(F.col("train"), F.col("train_known"))
                  - safe_ratio(F.col("now"), F.col("known")))) / 2).alias("drift")))
    drift = apart.unionByName(levels).withColumnRenamed("period", "side")
    return sides.join(drift, ["feature", "side"], "left").select(
        "feature", F.col("side").alias("target_rainy_year"), "role",
        safe_ratio(F.col("train_rows") - F.col("train_known"), F.col("train_rows")).alias("train_missing_rate"),
        safe_ratio(F.col("rows") - F.col("known"), F.col("rows")).alias("period_missing_rate"), "drift")
