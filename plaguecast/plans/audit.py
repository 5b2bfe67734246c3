"""Audit of the season label before training.

The audit spine is the label spine with no excluded year, widened with QA counts, ENSO
availability and six source-coverage flags.  Each source is first reduced to the
distinct keys a flag needs (a map-side combined aggregate), then left-joined on the
lot-year, so no source row is ever paired with more than one spine row's work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plaguecast import recipe
from plaguecast.functions.columns import safe_ratio
from plaguecast.plans.features import enso_features
from plaguecast.plans.spine import SPINE_COLUMNS, label_spine
from plaguecast.session import materialize, write_text

COVERAGE_FLAGS = (
    "has_target_year_rainy_climate", "has_prior_rainy_climate_history", "has_any_productividad",
    "has_same_label_productividad", "has_any_spatial", "has_same_year_spatial",
)
KEY = ["lot_key", "target_rainy_year"]


def audit_spine_base(samples: DataFrame) -> DataFrame:
    """Label spine over every year, with the count of review or duplicate QA statuses."""
    return label_spine(samples, exclude_years=(), extra_aggregates={
        "n_review_or_duplicate_status":
            F.count_if(F.col("qa_status").isin("review", "duplicate"))})


def source_coverage(spine: DataFrame, climate: DataFrame, production: DataFrame,
                    snapshots: DataFrame) -> DataFrame:
    """Whether climate, production and shape sources exist for each lot-year (never NULL)."""
    lo, hi = recipe.CLIMATE_MONTHS
    y = F.col("target_rainy_year")
    base = spine.select(
        "lot_key", "target_rainy_year", "productivity_lot_key",
        F.concat((y - 1).cast("string"), F.lit("_"), y.cast("string"))
        .alias("climate_zafra_for_target"),
        F.concat((y - 1).cast("string"), F.lit("-"), y.cast("string")).alias("_prod_zafra"))
    rainy = climate.where(F.col("mes").between(lo, hi))
    clim_season = (rainy.select(F.col("cod_cg").alias("lot_key"),
                                F.col("zafra").alias("climate_zafra_for_target"))
                   .distinct().withColumn("has_target_year_rainy_climate", F.lit(True)))
    clim_first = (rainy.groupBy(F.col("cod_cg").alias("lot_key"))
                  .agg(F.min("fecha_inicio").alias("_first_rainy_pentad")))
    prod_any = (production.select(F.col("lote").alias("productivity_lot_key")).distinct()
                .withColumn("has_any_productividad", F.lit(True)))
    prod_season = (production.select(F.col("lote").alias("productivity_lot_key"),
                                     F.col("zafra").alias("_prod_zafra")).distinct()
                   .withColumn("has_same_label_productividad", F.lit(True)))
    shape_any = (snapshots.select(F.col("environmental_lot_key").alias("lot_key")).distinct()
                 .withColumn("has_any_spatial", F.lit(True)))
    shape_year = (snapshots.select(F.col("environmental_lot_key").alias("lot_key"),
                                   F.col("shape_year").alias("target_rainy_year")).distinct()
                  .withColumn("has_same_year_spatial", F.lit(True)))
    out = (base
           .join(clim_season, ["lot_key", "climate_zafra_for_target"], "left")
           .join(clim_first, "lot_key", "left")
           .join(prod_any, "productivity_lot_key", "left")
           .join(prod_season, ["productivity_lot_key", "_prod_zafra"], "left")
           .join(shape_any, "lot_key", "left")
           .join(shape_year, KEY, "left"))
    prior = F.col("_first_rainy_pentad") < F.make_date(y, F.lit(1), F.lit(1))
    return out.select(
        *KEY, "climate_zafra_for_target",
        F.coalesce(F.col("has_target_year_rainy_climate"), F.lit(False))
        .alias("has_target_year_rainy_climate"),
        F.coalesce(prior, F.lit(False)).alias("has_prior_rainy_climate_history"),
        *[F.coalesce(F.col(c), F.lit(False)).alias(c) for c in COVERAGE_FLAGS[2:]])


AUDIT_EXTRA = (
    "n_review_or_duplicate_status", "has_core_enso_forecast", "enso_oni_january",
    "enso_nino34_january", "enso_soi_january", "enso_mei_january", "climate_zafra_for_target",
) + COVERAGE_FLAGS


def audit_season_labels(samples: DataFrame, outlook: DataFrame, monthly: DataFrame,
                        climate: DataFrame, production: DataFrame,
                        snapshots: DataFrame) -> DataFrame:
    """Every lot-year's label columns with QA counts, ENSO availability and source coverage."""
    spine = materialize(audit_spine_base(samples))
    enso = enso_features(spine, outlook, monthly).select(
        *KEY, F.col("enso_has_core_forecast_windows").alias("has_core_enso_forecast"),
        *[F.col(f"enso_jan_{i}").alias(f"enso_{i}_january")
          for i in ("oni", "nino34", "soi", "mei")])
    cover = source_coverage(spine, climate, production, snapshots)
    return (spine.join(enso, KEY, "left").join(cover, KEY, "left")
            .select(*SPINE_COLUMNS, *AUDIT_EXTRA))


def label_report_by_year(audit: DataFrame) -> DataFrame:
    """Per target year: label counts, status counts and source coverage."""
    def flag_rows(c):
        return F.count_if(F.col(c)).alias(c)

    agg = audit.groupBy("target_rainy_year").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("lot_key").alias("lots"),
        F.count_if(F.col("target_trainable")).alias("trainable_rows"),
        F.coalesce(F.sum("target_plague_gt_050_raw"), F.lit(0)).cast("bigint")
        .alias("positives_raw"),
        F.coalesce(F.sum("target_plague_gt_050_clean"), F.lit(0)).cast("bigint")
        .alias("positives_clean"),
        F.count_if(F.col("target_status") == "unknown_no_valid_nymph_observation")
        .alias("unknown_targets"),
        F.count_if(F.col("target_status") == "clean_negative_with_suspicious_measurement")
        .alias("clean_negative_with_suspicious_measurement"),
        F.coalesce(F.sum("n_possible_sampling_error"), F.lit(0)).cast("bigint")
        .alias("possible_sampling_error_rows"),
        F.coalesce(F.sum("n_edge_month_observations"), F.lit(0)).cast("bigint")
        .alias("edge_month_rows"),
        flag_rows("has_core_enso_forecast"),
        flag_rows("has_prior_rainy_climate_history"),
        flag_rows("has_target_year_rainy_climate"),
        flag_rows("has_any_productividad"),
        flag_rows("has_same_label_productividad"),
        flag_rows("has_any_spatial"),
        flag_rows("has_same_year_spatial"),
    )
    return agg.select(
        "*",
        safe_ratio(F.col("positives_raw"), F.col("rows")).alias("positive_rate_raw"),
        safe_ratio(F.col("positives_clean"), F.col("trainable_rows"))
        .alias("positive_rate_clean_trainable"),
        (F.col("positives_raw") - F.col("positives_clean")).alias("target_delta"))


def _slices():
    """(slice name, membership condition) of the three review slices."""
    return (
        ("multiple_plague_zafras", F.col("plague_zafras").contains(",")),
        ("edge_month_observations", F.col("n_edge_month_observations") > 0),
        ("sampling_error_changes_target",
         F.coalesce(F.col("target_plague_gt_050_raw"), F.lit(0))
         != F.coalesce(F.col("target_plague_gt_050_clean"), F.lit(0))),
    )


def label_audit_slices(audit: DataFrame) -> DataFrame:
    """Audit rows that need review, one row per slice they belong to."""
    conds = [F.when(cond, F.lit(name)) for name, cond in _slices()]
    return (audit.select(F.explode(F.array_compact(F.array(*conds))).alias("slice"), *KEY))


def write_label_audit(audit: DataFrame, folder: str) -> DataFrame:
    """Write the audit rows, both reports and a table for each slice; return the written rows."""
    audit.write.parquet(f"{folder}/audit")
    rows = audit.sparkSession.read.parquet(f"{folder}/audit")
    label_report_by_year(rows).write.parquet(f"{folder}/report_by_year")
    overall = label_report_overall(rows).select(F.to_json(F.struct("*"))).first()[0]
    write_text(audit.sparkSession, f"{folder}/report_overall.json", overall)
    for name, condition in _slices():
        rows.where(condition).write.parquet(f"{folder}/{name}")
    return rows


REPORT_FLAGS = ("has_core_enso_forecast",) + COVERAGE_FLAGS
# Every status the label rule can assign, in report order.
TARGET_STATUSES = ("clean_negative", "clean_negative_with_suspicious_measurement",
                   "clean_positive", "unknown_no_valid_nymph_observation")


def label_report_overall(audit: DataFrame) -> DataFrame:
    """The whole label audit in one row: totals, rates, status counts, slices and coverage."""
    slice_counts = [F.count_if(cond).alias(f"_slice_{name}") for name, cond in _slices()]
    totals = audit.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("target_trainable")).alias("trainable_rows"),
        F.count_distinct("lot_key").alias("distinct_lots"),
        F.array_sort(F.collect_set("target_rainy_year")).alias("target_years"),
        F.coalesce(F.sum("target_plague_gt_050_raw"), F.lit(0)).cast("bigint")
        .alias("positive_raw"),
        F.coalesce(F.sum("target_plague_gt_050_clean"), F.lit(0)).cast("bigint")
        .alias("positive_clean"),
        *[F.count_if(F.col("target_status") == st).alias(f"_status_{i}")
          for i, st in enumerate(TARGET_STATUSES)],
        *slice_counts,
        *[F.count_if(F.col(c)).alias(f"_flag_{c}") for c in REPORT_FLAGS])
    status_map = F.map_filter(
        F.map_from_arrays(F.array(*[F.lit(st) for st in TARGET_STATUSES]),
                          F.array(*[F.col(f"_status_{i}")
                                    for i in range(len(TARGET_STATUSES))])),
        lambda k, v: v > 0)
    coverage = F.map_from_arrays(
        F.array(*[F.lit(c) for c in REPORT_FLAGS]),
        F.array(*[F.struct(F.col(f"_flag_{c}").alias("rows"),
                           safe_ratio(F.col(f"_flag_{c}"), F.col("total_rows")).alias("rate"))
                  for c in REPORT_FLAGS]))
    return totals.select(
        "total_rows", "trainable_rows", "distinct_lots",
        F.col("target_years").cast("array<int>").alias("target_years"),
        "positive_raw", "positive_clean",
        safe_ratio(F.col("positive_raw"), F.col("total_rows")).alias("positive_rate_raw"),
        safe_ratio(F.col("positive_clean"), F.col("trainable_rows"))
        .alias("positive_rate_clean_trainable"),
        status_map.alias("target_status_counts"),
        (F.col("positive_raw") - F.col("positive_clean")).alias("positive_delta"),
        F.col("_slice_edge_month_observations").alias("rows_with_edge_month_observations"),
        F.col("_slice_multiple_plague_zafras").alias("rows_with_multiple_plague_zafras"),
        F.col("_slice_sampling_error_changes_target")
        .alias("rows_where_sampling_error_exclusion_changes_target"),
        coverage.alias("join_coverage"))
