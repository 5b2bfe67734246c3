"""The five point-in-time feature families, each at the spine's (lot_key, target_rainy_year) grain.

No family reads anything dated after its cutoff: ENSO uses the January bulletin and
January indices of the target year; climate and infestation history use strictly
earlier calendar years; production uses records closed by 31 January; shapes use the
snapshot of the year or an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plaguecast import recipe
from plaguecast.functions.dates import crop_age_days, parse_iso_date
from plaguecast.operators.asof import asof_latest
from plaguecast.operators.prior_periods import UNBOUNDED, prior_period_aggregates

SPINE_KEY = ("lot_key", "target_rainy_year")


def _probes(spine: DataFrame) -> DataFrame:
    return spine.select(*SPINE_KEY)


# ---------------------------------------------------------------- ENSO

def _forecast_by_year(outlook: DataFrame) -> DataFrame:
    season = F.col("target_season")
    exprs = []
    for s in recipe.CORE_FORECAST_SEASONS:
        for short, col in recipe.ENSO_PROBABILITIES:
            exprs.append(F.max(F.when(season == s, F.col(col))).alias(
                f"enso_{s.lower()}_{short}_pct"))
    core = F.count_if(season.isin(*recipe.CORE_FORECAST_SEASONS))
    return outlook.groupBy("forecast_year").agg(*exprs, core.alias("_core_rows"))


def forecast_pivot(outlook: DataFrame) -> DataFrame:
    """One row per bulletin year: the maximum of each probability for the five core seasons,
    and whether exactly five rows (repeats counted) name a core season."""
    return (_forecast_by_year(outlook)
            .withColumn("has_core_forecast_windows", F.col("_core_rows") == 5)
            .drop("_core_rows"))


FORECAST_COLUMNS = tuple(f"enso_{s.lower()}_{short}_pct"
                         for s in recipe.CORE_FORECAST_SEASONS
                         for short, _ in recipe.ENSO_PROBABILITIES)
INDEX_COLUMNS = tuple(f"enso_jan_{i}" for i in recipe.ENSO_INDICES)


def january_indices(monthly: DataFrame) -> DataFrame:
    """Per year, the maximum of each January index value and the number of January rows."""
    return (monthly.where(F.col("month") == 1).groupBy("year")
            .agg(*[F.max(i).alias(f"enso_jan_{i}") for i in recipe.ENSO_INDICES],
                 F.count(F.lit(1)).alias("_jan_rows")))


def enso_features(spine: DataFrame, outlook: DataFrame, monthly: DataFrame) -> DataFrame:
    """Attach the target year's January bulletin and January index values to each spine row.

    Both dimensions are reduced to one row per year before the join, so the broadcast
    side is bounded by the number of calendar years.  The completeness flag counts joined
    rows as a row-level join would: core-season rows times January rows (at least one).
    """
    pivot = _forecast_by_year(outlook)
    jan = january_indices(monthly)
    probes = _probes(spine)
    out = probes.join(pivot, probes.target_rainy_year == pivot.forecast_year, "left")
    out = out.join(jan, out.target_rainy_year == jan.year, "left")
    jan_rows = F.greatest(F.coalesce(F.col("_jan_rows"), F.lit(0)), F.lit(1))
    flag = F.coalesce(F.col("_core_rows") * jan_rows == 5, F.lit(False))
    return out.select(*SPINE_KEY, *FORECAST_COLUMNS, *INDEX_COLUMNS,
                      flag.alias("enso_has_core_forecast_windows"))


# ---------------------------------------------------------------- climate

def rainy_season_climate(climate: DataFrame, spine: DataFrame) -> DataFrame:
    """June-October climate per spine lot and calendar year (exact key match, no trimming)."""
    lo, hi = recipe.CLIMATE_MONTHS
    lots = spine.select(F.col("lot_key").alias("cod_cg")).distinct()
    rows = (climate.where(F.col("mes").between(lo, hi))
            .join(lots, "cod_cg", "left_semi"))
    return (rows.groupBy(F.col("cod_cg").alias("lot_key"),
                         F.year("fecha_inicio").cast("int").alias("climate_year"))
            .agg(F.count(F.lit(1)).alias("hist_rainy_pentads"),
                 F.sum("precipitacion_sum").alias("annual_rainy_precip_sum_mm"),
                 F.sum("eto_sum").alias("annual_rainy_eto_sum_mm"),
                 F.avg("temperatura_mean").alias("annual_rainy_temp_mean_c"),
                 F.avg("temperatura_max").alias("annual_rainy_temp_max_c"),
                 F.avg("temperatura_min").alias("annual_rainy_temp_min_c"),
                 F.avg("humedad_relativa").alias("annual_rainy_relative_humidity_pct"),
                 F.sum("radiacion_sum").alias("annual_rainy_radiation_sum"),
                 F.max("indice_calor_max").alias("annual_rainy_heat_index_max"),
                 F.avg("mojadura_mean").alias("annual_rainy_leaf_wetness_mean")))


def first_rainy_seasons(climate: DataFrame) -> DataFrame:
    """The first calendar year with June-October climate of every lot, in the spine or not."""
    return (climate.where(F.col("mes").between(*recipe.CLIMATE_MONTHS) & F.col("cod_cg").isNotNull())
            .groupBy(F.col("cod_cg").alias("lot_key"))
            .agg(F.min(F.year("fecha_inicio")).cast("int").alias("first_season")))


def climate_history_features(spine: DataFrame, climate: DataFrame) -> DataFrame:
    """Average rainy-season climate of each spine lot's strictly earlier years."""
    yearly = rainy_season_climate(climate, spine).withColumnRenamed(
        "climate_year", "target_rainy_year")
    aggs = {
        "hist_rainy_year_count": (F.count, "hist_rainy_pentads", UNBOUNDED, -1),
        "hist_rainy_pentad_count": (F.sum, "hist_rainy_pentads", UNBOUNDED, -1),
        "hist_rainy_precip_sum_mm_mean": (F.avg, "annual_rainy_precip_sum_mm", UNBOUNDED, -1),
        "hist_rainy_precip_sum_mm_min": (F.min, "annual_rainy_precip_sum_mm", UNBOUNDED, -1),
        "hist_rainy_precip_sum_mm_max": (F.max, "annual_rainy_precip_sum_mm", UNBOUNDED, -1),
        "hist_rainy_eto_sum_mm_mean": (F.avg, "annual_rainy_eto_sum_mm", UNBOUNDED, -1),
        "hist_rainy_temp_mean_c_mean": (F.avg, "annual_rainy_temp_mean_c", UNBOUNDED, -1),
        "hist_rainy_temp_max_c_mean": (F.avg, "annual_rainy_temp_max_c", UNBOUNDED, -1),
        "hist_rainy_temp_min_c_mean": (F.avg, "annual_rainy_temp_min_c", UNBOUNDED, -1),
        "hist_rainy_relative_humidity_pct_mean":
            (F.avg, "annual_rainy_relative_humidity_pct", UNBOUNDED, -1),
        "hist_rainy_radiation_sum_mean": (F.avg, "annual_rainy_radiation_sum", UNBOUNDED, -1),
        "hist_rainy_heat_index_max_mean": (F.avg, "annual_rainy_heat_index_max", UNBOUNDED, -1),
        "hist_rainy_leaf_wetness_mean_mean":
            (F.avg, "annual_rainy_leaf_wetness_mean", UNBOUNDED, -1),
    }
    out = prior_period_aggregates(_probes(spine), yearly, key="lot_key",
                                  period="target_rainy_year", aggregates=aggs)
    return out.withColumn("hist_rainy_year_count", F.col("hist_rainy_year_count").cast("bigint"))


# ---------------------------------------------------------------- infestation history

def infestation_history_features(spine: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Each spine lot-year's own infestation history from strictly earlier calendar years."""
    aggs = {
        "plague_prev_year": (F.max, "clean_target", -1, -1),
        "plague_count_last3": (F.sum, "clean_target", -3, -1),
        "plague_known_years_last3": (F.count, "clean_target", -3, -1),
        "plague_count_all_prior": (F.sum, "clean_target", UNBOUNDED, -1),
        "plague_known_years_all_prior": (F.count, "clean_target", UNBOUNDED, -1),
        "plague_prior_mean_max_valid_ninfas": (F.avg, "max_valid_ninfas", UNBOUNDED, -1),
        "plague_prior_max_valid_ninfas": (F.max, "max_valid_ninfas", UNBOUNDED, -1),
    }
    out = prior_period_aggregates(_probes(spine), outcomes, key="lot_key",
                                  period="target_rainy_year", aggregates=aggs)
    return out.select(
        *SPINE_KEY,
        F.col("plague_prev_year").cast("int").alias("plague_prev_year"),
        F.col("plague_count_last3").cast("bigint").alias("plague_count_last3"),
        F.col("plague_known_years_last3").cast("bigint").alias("plague_known_years_last3"),
        F.col("plague_count_all_prior").cast("bigint").alias("plague_count_all_prior"),
        F.col("plague_known_years_all_prior").cast("bigint")
        .alias("plague_known_years_all_prior"),
        "plague_prior_mean_max_valid_ninfas", "plague_prior_max_valid_ninfas")


# ---------------------------------------------------------------- production

def production_close_dates(production: DataFrame) -> DataFrame:
    """Every production row with its close date parsed (well-formed ISO, 2000 or later)."""
    return production.select("lote", "zafra", "cierre",
                             parse_iso_date(F.col("cierre")).alias("cierre_date"))


PRODUCTION_ATTRIBUTES = (
    ("prod_variedad", "variedad"), ("prod_grupo_de_suelo", "grupo_de_suelo"),
    ("prod_familia_de_suelo", "familia_de_suelo"), ("prod_grupo_de_humedad", "grupo_de_humedad"),
    ("prod_area_ha", "area"), ("prod_no_corte", "no_corte"), ("prod_codigo_zae", "codigo_zae"),
    ("prod_estrato", "estrato"),
)


def production_features(spine: DataFrame, production: DataFrame) -> DataFrame:
    """The latest production record closed by 31 January of the target year, per spine row."""
    month, day = recipe.PRODUCTION_CUTOFF_MONTH_DAY
    d = parse_iso_date(F.col("cierre"))
    # First target year a record serves: its own year when closed by the cutoff day.
    after_cutoff = (F.month(d) > month) | ((F.month(d) == month) & (F.dayofmonth(d) > day))
    first_year = (F.year(d) + F.when(after_cutoff, 1).otherwise(0)).cast("int")
    values = {"prod_source_zafra": F.col("zafra"), "prod_cierre_date": d}
    values.update({name: F.col(src) for name, src in PRODUCTION_ATTRIBUTES})
    probes = spine.select(F.col("productivity_lot_key"), "target_rainy_year").distinct()
    hit = asof_latest(
        probes, production, probe_key="productivity_lot_key", probe_period="target_rainy_year",
        record_key=F.col("lote"), record_period=first_year,
        record_order=[d, F.struct(*[F.col(src) for _, src in PRODUCTION_ATTRIBUTES],
                                  F.col("zafra"))],
        values=values, found_column="prod_has_record_by_jan31")
    joined = spine.select(*SPINE_KEY, "productivity_lot_key").join(
        hit, ["productivity_lot_key", "target_rainy_year"], "left")
    start = F.date_add(F.col("prod_cierre_date"), 1)
    year = F.col("target_rainy_year")
    ages = [crop_age_days(F.col("crop_start_date"), year, m).alias(f"crop_age_days_{name}_01")
            for name, m in recipe.CROP_AGE_MONTHS]
    return (joined.withColumn("crop_start_date", start)
            .select(*SPINE_KEY, "prod_source_zafra", "prod_cierre_date", "crop_start_date",
                    *ages, *[name for name, _ in PRODUCTION_ATTRIBUTES],
                    F.coalesce(F.col("prod_has_record_by_jan31"), F.lit(False))
                    .alias("prod_has_record_by_jan31")))


# ---------------------------------------------------------------- shapes

SHAPE_VALUES = (
    ("spatial_shape_year", "shape_year"), ("spatial_centroid_lon", "centroid_lon"),
    ("spatial_centroid_lat", "centroid_lat"),
    ("spatial_area_ha_dissolved", "area_ha_dissolved"),
    ("spatial_perimeter_m_dissolved", "perimeter_m_dissolved"),
    ("spatial_geometry_valid", "geometry_valid"), ("spatial_geometry_empty", "geometry_empty"),
)


def shape_features(spine: DataFrame, snapshots: DataFrame) -> DataFrame:
    """The lot's snapshot of the target year, else its latest earlier one (never a later one)."""
    hit = asof_latest(
        _probes(spine), snapshots, probe_key="lot_key", probe_period="target_rainy_year",
        record_key=F.col("environmental_lot_key"), record_period=F.col("shape_year"),
        record_order=[F.col("shape_year")],
        values={name: F.col(src) for name, src in SHAPE_VALUES},
        found_column="spatial_has_record")
    return hit.select(*SPINE_KEY, *[name for name, _ in SHAPE_VALUES], "spatial_has_record")
