-- uses: ds=training_dataset
-- Distribution of each numeric (non-boolean) feature over its finite train values.
WITH tr AS (
    SELECT CAST(enso_amj_la_nina_pct AS DOUBLE) AS enso_amj_la_nina_pct,
        CAST(enso_amj_neutral_pct AS DOUBLE) AS enso_amj_neutral_pct,
        CAST(enso_amj_el_nino_pct AS DOUBLE) AS enso_amj_el_nino_pct,
        CAST(enso_mjj_la_nina_pct AS DOUBLE) AS enso_mjj_la_nina_pct,
        CAST(enso_mjj_neutral_pct AS DOUBLE) AS enso_mjj_neutral_pct,
        CAST(enso_mjj_el_nino_pct AS DOUBLE) AS enso_mjj_el_nino_pct,
        CAST(enso_jja_la_nina_pct AS DOUBLE) AS enso_jja_la_nina_pct,
        CAST(enso_jja_neutral_pct AS DOUBLE) AS enso_jja_neutral_pct,
        CAST(enso_jja_el_nino_pct AS DOUBLE) AS enso_jja_el_nino_pct,
        CAST(enso_jas_la_nina_pct AS DOUBLE) AS enso_jas_la_nina_pct,
        CAST(enso_jas_neutral_pct AS DOUBLE) AS enso_jas_neutral_pct,
        CAST(enso_jas_el_nino_pct AS DOUBLE) AS enso_jas_el_nino_pct,
        CAST(enso_aso_la_nina_pct AS DOUBLE) AS enso_aso_la_nina_pct,
        CAST(enso_aso_neutral_pct AS DOUBLE) AS enso_aso_neutral_pct,
        CAST(enso_aso_el_nino_pct AS DOUBLE) AS enso_aso_el_nino_pct,
        CAST(enso_jan_oni AS DOUBLE) AS enso_jan_oni,
        CAST(enso_jan_nino34 AS DOUBLE) AS enso_jan_nino34,
        CAST(enso_jan_soi AS DOUBLE) AS enso_jan_soi,
        CAST(enso_jan_mei AS DOUBLE) AS enso_jan_mei,
        CAST(enso_jan_pdo AS DOUBLE) AS enso_jan_pdo,
        CAST(enso_jan_amo AS DOUBLE) AS enso_jan_amo,
        CAST(hist_rainy_year_count AS DOUBLE) AS hist_rainy_year_count,
        CAST(hist_rainy_pentad_count AS DOUBLE) AS hist_rainy_pentad_count,
        CAST(hist_rainy_precip_sum_mm_mean AS DOUBLE) AS hist_rainy_precip_sum_mm_mean,
        CAST(hist_rainy_precip_sum_mm_min AS DOUBLE) AS hist_rainy_precip_sum_mm_min,
        CAST(hist_rainy_precip_sum_mm_max AS DOUBLE) AS hist_rainy_precip_sum_mm_max,
        CAST(hist_rainy_eto_sum_mm_mean AS DOUBLE) AS hist_rainy_eto_sum_mm_mean,
        CAST(hist_rainy_temp_mean_c_mean AS DOUBLE) AS hist_rainy_temp_mean_c_mean,
        CAST(hist_rainy_temp_max_c_mean AS DOUBLE) AS hist_rainy_temp_max_c_mean,
        CAST(hist_rainy_temp_min_c_mean AS DOUBLE) AS hist_rainy_temp_min_c_mean,
        CAST(hist_rainy_relative_humidity_pct_mean AS DOUBLE) AS hist_rainy_relative_humidity_pct_mean,
        CAST(hist_rainy_radiation_sum_mean AS DOUBLE) AS hist_rainy_radiation_sum_mean,
        CAST(hist_rainy_heat_index_max_mean AS DOUBLE) AS hist_rainy_heat_index_max_mean,
        CAST(hist_rainy_leaf_wetness_mean_mean AS DOUBLE) AS hist_rainy_leaf_wetness_mean_mean,
        CAST(plague_prev_year AS DOUBLE) AS plague_prev_year,
        CAST(plague_count_last3 AS DOUBLE) AS plague_count_last3,
        CAST(plague_known_years_last3 AS DOUBLE) AS plague_known_years_last3,
        CAST(plague_count_all_prior AS DOUBLE) AS plague_count_all_prior,
        CAST(plague_known_years_all_prior AS DOUBLE) AS plague_known_years_all_prior,
        CAST(plague_prior_mean_max_valid_ninfas AS DOUBLE) AS plague_prior_mean_max_valid_ninfas,
        CAST(plague_prior_max_valid_ninfas AS DOUBLE) AS plague_prior_max_valid_ninfas,
        CAST(crop_age_days_jun_01 AS DOUBLE) AS crop_age_days_jun_01,
        CAST(crop_age_days_jul_01 AS DOUBLE) AS crop_age_days_jul_01,
        CAST(crop_age_days_aug_01 AS DOUBLE) AS crop_age_days_aug_01,
        CAST(crop_age_days_sep_01 AS DOUBLE) AS crop_age_days_sep_01,
        CAST(crop_age_days_oct_01 AS DOUBLE) AS crop_age_days_oct_01,
        CAST(prod_area_ha AS DOUBLE) AS prod_area_ha,
        CAST(spatial_shape_year AS DOUBLE) AS spatial_shape_year,
        CAST(spatial_centroid_lon AS DOUBLE) AS spatial_centroid_lon,
        CAST(spatial_centroid_lat AS DOUBLE) AS spatial_centroid_lat,
        CAST(spatial_area_ha_dissolved AS DOUBLE) AS spatial_area_ha_dissolved,
        CAST(spatial_perimeter_m_dissolved AS DOUBLE) AS spatial_perimeter_m_dissolved
    FROM ds
    WHERE CAST(target_rainy_year AS VARCHAR) IN ('2015', '2016', '2017', '2018', '2019', '2020', '2022', '2023')
), long AS (
    SELECT feature, CASE WHEN isinf(value) OR isnan(value) THEN NULL ELSE value END AS value
    FROM tr UNPIVOT INCLUDE NULLS (value FOR feature IN (enso_amj_la_nina_pct, enso_amj_neutral_pct, enso_amj_el_nino_pct, enso_mjj_la_nina_pct, enso_mjj_neutral_pct, enso_mjj_el_nino_pct, enso_jja_la_nina_pct, enso_jja_neutral_pct, enso_jja_el_nino_pct, enso_jas_la_nina_pct, enso_jas_neutral_pct, enso_jas_el_nino_pct, enso_aso_la_nina_pct, enso_aso_neutral_pct, enso_aso_el_nino_pct, enso_jan_oni, enso_jan_nino34, enso_jan_soi, enso_jan_mei, enso_jan_pdo, enso_jan_amo, hist_rainy_year_count, hist_rainy_pentad_count, hist_rainy_precip_sum_mm_mean, hist_rainy_precip_sum_mm_min, hist_rainy_precip_sum_mm_max, hist_rainy_eto_sum_mm_mean, hist_rainy_temp_mean_c_mean, hist_rainy_temp_max_c_mean, hist_rainy_temp_min_c_mean, hist_rainy_relative_humidity_pct_mean, hist_rainy_radiation_sum_mean, hist_rainy_heat_index_max_mean, hist_rainy_leaf_wetness_mean_mean, plague_prev_year, plague_count_last3, plague_known_years_last3, plague_count_all_prior, plague_known_years_all_prior, plague_prior_mean_max_valid_ninfas, plague_prior_max_valid_ninfas, crop_age_days_jun_01, crop_age_days_jul_01, crop_age_days_aug_01, crop_age_days_sep_01, crop_age_days_oct_01, prod_area_ha, spatial_shape_year, spatial_centroid_lon, spatial_centroid_lat, spatial_area_ha_dissolved, spatial_perimeter_m_dissolved))
)
SELECT feature, count(value) AS "count", avg(value) AS mean,
       CASE WHEN count(value) >= 2 THEN stddev_samp(value) END AS std, min(value) AS min,
       quantile_cont(value, 0.01) AS p01, quantile_cont(value, 0.05) AS p05,
       quantile_cont(value, 0.50) AS p50, quantile_cont(value, 0.95) AS p95,
       quantile_cont(value, 0.99) AS p99, max(value) AS max
FROM long GROUP BY feature
