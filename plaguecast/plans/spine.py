"""The labelled lot-year spine and the yearly outcomes that history features draw on.

Everything here is one filter plus one grouped aggregation on (lot, year).  All
aggregates are algebraic (counts, extrema, boolean ors) or small distinct sets, so
Spark combines them map-side before the shuffle: a lot holding a large share of all
samples costs one partial-aggregate row per task, not a hot reducer.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plaguecast import recipe
from plaguecast.functions.columns import nan_to_null
from plaguecast.functions.dates import season_rule

ERROR_FLAG = "flag_ninfas_posible_error_muestreo"
DUPLICATE_FLAG = "flag_duplicado_exacto"

SPINE_COLUMNS = (
    "lot_key", "target_rainy_year", "productivity_lot_key", "ingenio", "mill_name",
    "plague_zafras", "n_observations", "n_core_rainy_observations",
    "n_edge_month_observations", "first_visit", "last_visit", "n_nymph_observations_raw",
    "n_valid_nymph_observations", "target_max_ninfas_raw", "target_max_valid_ninfas",
    "target_plague_gt_050_raw", "target_plague_gt_050_clean", "target_status",
    "target_trainable", "n_obs_gt_050_raw", "n_valid_obs_gt_050", "n_possible_sampling_error",
    "n_extreme_ninfas", "n_ninfas_outlier", "has_suspicious_date", "has_ambiguous_lot_zero",
    "has_possible_lot_zero", "target_year_rules",
)


def usable_samples(samples: DataFrame) -> DataFrame:
    """Samples that are not flagged as repeats of another sample."""
    return samples.where(~F.col(DUPLICATE_FLAG))


def ml_ready_samples(samples: DataFrame) -> DataFrame:
    """Usable samples that are not sampling errors and carry a measurement (NaN is none).

    All columns are returned unchanged.
    """
    return usable_samples(samples).where(
        ~F.col(ERROR_FLAG) & F.col("ninfas_tallo").isNotNull() & ~F.isnan("ninfas_tallo"))


def eligible_samples(samples: DataFrame) -> DataFrame:
    """Samples that can enter the spine: both lot keys, a season label, not a repeat."""
    return samples.where(
        F.col("environmental_lot_key").isNotNull()
        & F.col("productivity_lot_key").isNotNull()
        & F.col("zafra").isNotNull()
        & ~F.col(DUPLICATE_FLAG))


def season_assignment(samples: DataFrame) -> DataFrame:
    """Target rainy year (calendar year of the visit) and month rule of each eligible sample."""
    fecha = F.col("fecha")
    return eligible_samples(samples).select(
        "record_id",
        F.col("environmental_lot_key").alias("lot_key"),
        F.year(fecha).cast("int").alias("target_rainy_year"),
        F.month(fecha).cast("int").alias("visit_month"),
        season_rule(fecha).alias("target_year_rule"),
    )


def _sorted_distinct_join(c: Column) -> Column:
    return F.array_join(F.array_sort(F.collect_set(c)), ", ")


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def label_spine(samples: DataFrame,
                exclude_years: Iterable[int] = recipe.EXCLUDED_SPINE_YEARS,
                extra_aggregates: dict[str, Column] | None = None) -> DataFrame:
    """One row per (lot_key, target_rainy_year) with the clean label, its status and audit counts.

    The clean label ignores measurements flagged as sampling errors; the raw label does not.
    A value of exactly the threshold is negative.  ``extra_aggregates`` adds aggregate
    columns over the same eligible rows (which also carry ``qa_status``) after the spine's.
    """
    t = recipe.PLAGUE_THRESHOLD
    obs = (eligible_samples(samples)
           .where(F.col("fecha").isNotNull())
           .select(
               F.col("environmental_lot_key").alias("lot_key"),
               F.year("fecha").cast("int").alias("target_rainy_year"),
               "productivity_lot_key", "ingenio", "mill_name", "zafra", "fecha",
               nan_to_null("ninfas_tallo").alias("ninfas"),
               F.col(ERROR_FLAG).alias("err"),
               "flag_ninfas_extremo", "flag_ninfas_outlier", "flag_fecha_sospechosa",
               "flag_lote_cero_extra_ambiguo", "flag_lote_posible_cero_extra", "qa_status",
               season_rule(F.col("fecha")).alias("rule")))
    excluded = list(exclude_years)
    if excluded:
        obs = obs.where(~F.col("target_rainy_year").isin(excluded))

    ninfas, err = F.col("ninfas"), F.col("err")
    valid = ninfas.isNotNull() & ~err
    agg = obs.groupBy("lot_key", "target_rainy_year").agg(
        F.min("productivity_lot_key").alias("productivity_lot_key"),
        F.min("ingenio").alias("ingenio"),
        F.min("mill_name").alias("mill_name"),
        _sorted_distinct_join(F.col("zafra")).alias("plague_zafras"),
        F.count(F.lit(1)).alias("n_observations"),
        _count_if(F.col("rule") == recipe.RULE_CORE).alias("n_core_rainy_observations"),
        _count_if(F.col("rule") != recipe.RULE_CORE).alias("n_edge_month_observations"),
        F.min("fecha").alias("first_visit"),
        F.max("fecha").alias("last_visit"),
        F.count(ninfas).alias("n_nymph_observations_raw"),
        _count_if(valid).alias("n_valid_nymph_observations"),
        F.max(ninfas).alias("target_max_ninfas_raw"),
        F.max(F.when(~err, ninfas)).alias("target_max_valid_ninfas"),
        _count_if(ninfas > t).alias("n_obs_gt_050_raw"),
        _count_if(valid & (ninfas > t)).alias("n_valid_obs_gt_050"),
        _count_if(err).alias("n_possible_sampling_error"),
        _count_if(F.col("flag_ninfas_extremo")).alias("n_extreme_ninfas"),
        _count_if(F.col("flag_ninfas_outlier")).alias("n_ninfas_outlier"),
        F.bool_or("flag_fecha_sospechosa").alias("has_suspicious_date"),
        F.bool_or("flag_lote_cero_extra_ambiguo").alias("has_ambiguous_lot_zero"),
        F.bool_or("flag_lote_posible_cero_extra").alias("has_possible_lot_zero"),
        _sorted_distinct_join(F.col("rule")).alias("target_year_rules"),
        *[expr.alias(name) for name, expr in (extra_aggregates or {}).items()],
    )
    n_valid = F.col("n_valid_nymph_observations")
    positive = F.col("n_valid_obs_gt_050") > 0
    return agg.select(
        *[F.col(c) for c in SPINE_COLUMNS[:15]],
        F.when(F.col("target_max_ninfas_raw").isNotNull(),
               (F.col("target_max_ninfas_raw") > t).cast("int"))
        .alias("target_plague_gt_050_raw"),
        F.when(n_valid == 0, F.lit(None).cast("int"))
        .when(positive, F.lit(1)).otherwise(F.lit(0)).alias("target_plague_gt_050_clean"),
        F.when(n_valid == 0, F.lit("unknown_no_valid_nymph_observation"))
        .when(positive, F.lit("clean_positive"))
        .when(F.col("n_possible_sampling_error") > 0,
              F.lit("clean_negative_with_suspicious_measurement"))
        .otherwise(F.lit("clean_negative")).alias("target_status"),
        (n_valid > 0).alias("target_trainable"),
        *[F.col(c) for c in SPINE_COLUMNS[19:]],
        *[F.col(name) for name in (extra_aggregates or {})],
    )


def yearly_outcomes(samples: DataFrame) -> DataFrame:
    """Each lot's clean outcome per calendar year from core rainy-month samples.

    Unlike the spine, only the environmental key is required and no year is excluded.
    """
    lo, hi = recipe.CORE_RAINY_MONTHS
    t = recipe.PLAGUE_THRESHOLD
    obs = (samples
           .where(F.col("environmental_lot_key").isNotNull() & F.col("fecha").isNotNull()
                  & F.col("zafra").isNotNull() & ~F.col(DUPLICATE_FLAG)
                  & F.month("fecha").between(lo, hi))
           .select(F.col("environmental_lot_key").alias("lot_key"),
                   F.year("fecha").cast("int").alias("target_rainy_year"),
                   nan_to_null("ninfas_tallo").alias("ninfas"),
                   F.col(ERROR_FLAG).alias("err")))
    ninfas, err = F.col("ninfas"), F.col("err")
    valid = ninfas.isNotNull() & ~err
    agg = obs.groupBy("lot_key", "target_rainy_year").agg(
        _count_if(valid).alias("n_valid"),
        _count_if(valid & (ninfas > t)).alias("n_pos"),
        F.max(F.when(~err, ninfas)).alias("max_valid_ninfas"))
    return agg.select(
        "lot_key", "target_rainy_year",
        F.when(F.col("n_valid") == 0, F.lit(None).cast("int"))
        .when(F.col("n_pos") > 0, F.lit(1)).otherwise(F.lit(0)).alias("clean_target"),
        "max_valid_ninfas")
