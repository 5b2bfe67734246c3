-- uses: ds=training_dataset
-- Missing values of every training feature on the training periods (NaN missing, infinity not).
WITH tr AS (
    SELECT * FROM ds
    WHERE CAST(target_rainy_year AS VARCHAR) IN ('2015', '2016', '2017', '2018', '2019', '2020', '2022', '2023')
), per AS (
    SELECT 'prod_variedad' AS feature, count(*) FILTER (WHERE prod_variedad IS NULL) AS missing_count, count(*) AS n, 'string' AS dtype FROM tr
    UNION ALL
    SELECT 'prod_grupo_de_suelo' AS feature, count(*) FILTER (WHERE prod_grupo_de_suelo IS NULL) AS missing_count, count(*) AS n, 'string' AS dtype FROM tr
    UNION ALL
    SELECT 'prod_familia_de_suelo' AS feature, count(*) FILTER (WHERE prod_familia_de_suelo IS NULL) AS missing_count, count(*) AS n, 'string' AS dtype FROM tr
    UNION ALL
    SELECT 'prod_grupo_de_humedad' AS feature, count(*) FILTER (WHERE prod_grupo_de_humedad IS NULL) AS missing_count, count(*) AS n, 'string' AS dtype FROM tr
    UNION ALL
    SELECT 'prod_no_corte' AS feature, count(*) FILTER (WHERE prod_no_corte IS NULL) AS missing_count, count(*) AS n, 'int' AS dtype FROM tr
    UNION ALL
    SELECT 'prod_codigo_zae' AS feature, count(*) FILTER (WHERE prod_codigo_zae IS NULL) AS missing_count, count(*) AS n, 'string' AS dtype FROM tr
    UNION ALL
    SELECT 'prod_estrato' AS feature, count(*) FILTER (WHERE prod_estrato IS NULL) AS missing_count, count(*) AS n, 'string' AS dtype FROM tr
    UNION ALL
    SELECT 'enso_amj_la_nina_pct' AS feature, count(*) FILTER (WHERE enso_amj_la_nina_pct IS NULL OR isnan(enso_amj_la_nina_pct)) AS missing_count, count(*) AS n, 'double' AS dtype FROM tr
    UNION ALL
    SELECT 'enso_amj_neutral_pct' AS feature, count(*) FILTER (WHERE enso_amj_neutral_pct IS NULL OR isnan(enso_amj_neutral_pct)) AS missing_count, count(*) AS n, 'double' AS dtype FROM tr
    UNION ALL
    SELECT 'enso_amj_el_nino_pct' AS feature, count(*) FILTER (WHERE enso_amj_el_nino_pct IS NULL OR isnan(enso_amj_el_nino_pct)) AS missing_count, count(*) AS n, 'double' AS dtype FROM tr
    UNION ALL
    SELECT 'enso_mjj_la_nina_pct' AS feature, count(*) FILTER (WHERE enso_mjj_la_nina_pct IS NULL OR isnan(enso_mjj_la_nina_pct)) AS missing_count, count(*) AS n, 'double' AS dtype FROM tr
    UNION ALL
    SELECT 'enso_mjj_neutral_pct' AS feature, count(*) FILTER (WHERE enso_mjj_neutral_pct IS NULL OR isnan(enso_mjj_neutral_pct)) AS missing_count, count(*) AS n, 'double' AS dtype FROM tr
    UNION ALL
    SELECT 'enso_mjj_el_nino_pct' AS feature, count(*) FILTER (WHERE enso_mjj_el_nino_pct IS NULL OR isnan(enso_mjj_el_nino_pct)) AS missing_count, count(*) AS n, 'double' AS dtype FROM tr
    UNION ALL
    SELECT 'enso_jja_la_nina_pct' AS feature, count(*) FILTER (WHERE enso_jja_la_nina_pct IS NULL OR isnan(enso_jja_la_nina_pct)) AS missing_count, count(*) AS n, 'double' AS dtype FROM tr
    UNION ALL
    SELECT 'enso_jja_neutral_pct' AS feature, count(*) FILTER (WHERE enso_jja_neutral_pct IS NULL OR isnan(enso_jja_neutral_pct)) AS missing_count, count(*) AS n, 'double' AS dtype FROM tr
    UNION ALL
    SELECT 'enso_jja_el_nino_pct' AS feature, count(*) FILTER (WHERE enso_jja_el_nino_pct IS NULL OR isnan(enso_jja_el_nino_pct)) AS missing_count, count(*) AS n, 'double' AS dtype FROM tr
    UNION ALL
    SELECT 'enso_jas_la_nina_pct' AS feature, count(*) FILTER (WHERE enso_jas_la_nina_pct IS NULL OR isnan(enso_jas_la_nina_pct)) AS missing_count, count(*) AS n, 'double' AS dtype FROM tr
    UNION ALL
    SELECT 'enso_jas_neutral_pct' AS feature, count(*) FILTER (WHERE enso_jas_neutral_pct IS NULL OR isnan(enso_jas_neutral_pct)) AS missing_count, count(*) AS n, 'double' AS dtype FROM tr
    UNION ALL
    SELECT 'enso_jas_el_nino_pct' AS feature, count(*) FILTER (WHERE enso_jas_el_nino_pct IS NULL OR isnan(enso_jas_el_nino_pct)) AS missing_count, count(*) AS n, 'double' AS dtype FROM tr
    UNION ALL
    SELECT 'enso_aso_la_nina_pct' AS feature, count(*) FILTER (WHERE enso_aso_la_nina_pct IS NULL OR isnan(enso_aso_la_nina_pct)) AS missing_count, count(*) AS n, 'double' AS dtype FROM tr
    UNION ALL
    SELECT 'enso_aso_neutral_pct' AS feature, count(*) FILTER (WHERE enso_aso_neutral_pct IS NULL OR isnan(enso_aso_neutral_pct)) AS missing_count, count(*) AS n, 'double' AS dtype FROM tr
    UNION ALL
    SELECT 'enso_aso_el_nino_pct' AS feature, count(*) FILTER (WHERE enso_aso_el_nino_pct IS NULL OR isnan(enso_aso_el_nino_pct)) AS missing_count, count(*) AS n, 'double' AS dtype FROM tr
    UNION ALL
    SELECT 'enso_jan_oni' AS feature, count(*) FILTER (WHERE enso_jan_oni IS NULL OR isnan(enso_jan_oni)) AS missing_count, count(*) AS n, 'double' AS dtype FROM tr
    UNION ALL
    SELECT 'enso_jan_nino34' AS feature, count(*) FILTER (WHERE enso_jan_nino34 IS NULL OR isnan(enso_jan_nino34)) AS missing_count, count(*) AS n, 'double' AS dtype FROM tr
    UNION ALL
    SELECT 'enso_jan_soi' AS feature, count(*) FILTER (WHERE enso_jan_soi IS NULL OR isnan(enso_jan_soi)) AS missing_count, count(*) AS n, 'double' AS dtype FROM tr
    UNION ALL
    SELECT 'enso_jan_mei' AS feature, count(*) FILTER (WHERE enso_jan_mei IS NULL OR isnan(enso_jan_mei)) AS missing_count, count(*) AS n, 'double' AS dtype FROM tr
    UNION ALL
    SELECT 'enso_jan_pdo' AS feature, count(*) FILTER (WHERE enso_jan_pdo IS NULL OR isnan(enso_jan_pdo)) AS missing_count, count(*) AS n, 'double' AS dtype FROM tr
    UNION ALL
    SELECT 'enso_jan_amo' AS feature, count(*) FILTER (WHERE enso_jan_amo IS NULL OR isnan(enso_jan_amo)) AS missing_count, count(*) AS n, 'double' AS dtype FROM tr
    UNION ALL
    SELECT 'hist_rainy_year_count' AS feature, count(*) FILTER (WHERE hist_rainy_year_count IS NULL) AS missing_count, count(*) AS n, 'bigint' AS dtype FROM tr
    UNION ALL
    SELECT 'hist_rainy_pentad_count' AS feature, count(*) FILTER (WHERE hist_rainy_pentad_count IS NULL) AS missing_count, count(*) AS n, 'bigint' AS dtype FROM tr
    UNION ALL
    SELECT 'hist_rainy_precip_sum_mm_mean' AS feature, count(*) FILTER (WHERE hist_rainy_precip_sum_mm_mean IS NULL OR isnan(hist_rainy_precip_sum_mm_mean)) AS missing_count, count(*) AS n, 'double' AS dtype FROM tr
    UNION ALL
    SELECT 'hist_rainy_precip_sum_mm_min' AS feature, count(*) FILTER (WHERE hist_rainy_precip_sum_mm_min IS NULL OR isnan(hist_rainy_precip_sum_mm_min)) AS missing_count, count(*) AS n, 'double' AS dtype FROM tr
    UNION ALL
    SELECT 'hist_rainy_precip_sum_mm_max' AS feature, count(*) FILTER (WHERE hist_rainy_precip_sum_mm_max IS NULL OR isnan(hist_rainy_precip_sum_mm_max)) AS missing_count, count(*) AS n, 'double' AS dtype FROM tr
    UNION ALL
    SELECT 'hist_rainy_eto_sum_mm_mean' AS feature, count(*) FILTER (WHERE hist_rainy_eto_sum_mm_mean IS NULL OR isnan(hist_rainy_eto_sum_mm_mean)) AS missing_count, count(*) AS n, 'double' AS dtype FROM tr
    UNION ALL
    SELECT 'hist_rainy_temp_mean_c_mean' AS feature, count(*) FILTER (WHERE hist_rainy_temp_mean_c_mean IS NULL OR isnan(hist_rainy_temp_mean_c_mean)) AS missing_count, count(*) AS n, 'double' AS dtype FROM tr
    UNION ALL
    SELECT 'hist_rainy_temp_max_c_mean' AS feature, count(*) FILTER (WHERE hist_rainy_temp_max_c_mean IS NULL OR isnan(hist_rainy_temp_max_c_mean)) AS missing_count, count(*) AS n, 'double' AS dtype FROM tr
    UNION ALL
    SELECT 'hist_rainy_temp_min_c_mean' AS feature, count(*) FILTER (WHERE hist_rainy_temp_min_c_mean IS NULL OR isnan(hist_rainy_temp_min_c_mean)) AS missing_count, count(*) AS n, 'double' AS dtype FROM tr
    UNION ALL
    SELECT 'hist_rainy_relative_humidity_pct_mean' AS feature, count(*) FILTER (WHERE hist_rainy_relative_humidity_pct_mean IS NULL OR isnan(hist_rainy_relative_humidity_pct_mean)) AS missing_count, count(*) AS n, 'double' AS dtype FROM tr
    UNION ALL
    SELECT 'hist_rainy_radiation_sum_mean' AS feature, count(*) FILTER (WHERE hist_rainy_radiation_sum_mean IS NULL OR isnan(hist_rainy_radiation_sum_mean)) AS missing_count, count(*) AS n, 'double' AS dtype FROM tr
    UNION ALL
    SELECT 'hist_rainy_heat_index_max_mean' AS feature, count(*) FILTER (WHERE hist_rainy_heat_index_max_mean IS NULL OR isnan(hist_rainy_heat_index_max_mean)) AS missing_count, count(*) AS n, 'double' AS dtype FROM tr
    UNION ALL
    SELECT 'hist_rainy_leaf_wetness_mean_mean' AS feature, count(*) FILTER (WHERE hist_rainy_leaf_wetness_mean_mean IS NULL OR isnan(hist_rainy_leaf_wetness_mean_mean)) AS missing_count, count(*) AS n, 'double' AS dtype FROM tr
    UNION ALL
    SELECT 'plague_prev_year' AS feature, count(*) FILTER (WHERE plague_prev_year IS NULL) AS missing_count, count(*) AS n, 'int' AS dtype FROM tr
    UNION ALL
    SELECT 'plague_count_last3' AS feature, count(*) FILTER (WHERE plague_count_last3 IS NULL) AS missing_count, count(*) AS n, 'bigint' AS dtype FROM tr
    UNION ALL
    SELECT 'plague_known_years_last3' AS feature, count(*) FILTER (WHERE plague_known_years_last3 IS NULL) AS missing_count, count(*) AS n, 'bigint' AS dtype FROM tr
    UNION ALL
    SELECT 'plague_count_all_prior' AS feature, count(*) FILTER (WHERE plague_count_all_prior IS NULL) AS missing_count, count(*) AS n, 'bigint' AS dtype FROM tr
    UNION ALL
    SELECT 'plague_known_years_all_prior' AS feature, count(*) FILTER (WHERE plague_known_years_all_prior IS NULL) AS missing_count, count(*) AS n, 'bigint' AS dtype FROM tr
    UNION ALL
    SELECT 'plague_prior_mean_max_valid_ninfas' AS feature, count(*) FILTER (WHERE plague_prior_mean_max_valid_ninfas IS NULL OR isnan(plague_prior_mean_max_valid_ninfas)) AS missing_count, count(*) AS n, 'double' AS dtype FROM tr
    UNION ALL
    SELECT 'plague_prior_max_valid_ninfas' AS feature, count(*) FILTER (WHERE plague_prior_max_valid_ninfas IS NULL OR isnan(plague_prior_max_valid_ninfas)) AS missing_count, count(*) AS n, 'double' AS dtype FROM tr
    UNION ALL
    SELECT 'crop_age_days_jun_01' AS feature, count(*) FILTER (WHERE crop_age_days_jun_01 IS NULL) AS missing_count, count(*) AS n, 'int' AS dtype FROM tr
    UNION ALL
    SELECT 'crop_age_days_jul_01' AS feature, count(*) FILTER (WHERE crop_age_days_jul_01 IS NULL) AS missing_count, count(*) AS n, 'int' AS dtype FROM tr
    UNION ALL
    SELECT 'crop_age_days_aug_01' AS feature, count(*) FILTER (WHERE crop_age_days_aug_01 IS NULL) AS missing_count, count(*) AS n, 'int' AS dtype FROM tr
    UNION ALL
    SELECT 'crop_age_days_sep_01' AS feature, count(*) FILTER (WHERE crop_age_days_sep_01 IS NULL) AS missing_count, count(*) AS n, 'int' AS dtype FROM tr
    UNION ALL
    SELECT 'crop_age_days_oct_01' AS feature, count(*) FILTER (WHERE crop_age_days_oct_01 IS NULL) AS missing_count, count(*) AS n, 'int' AS dtype FROM tr
    UNION ALL
    SELECT 'prod_area_ha' AS feature, count(*) FILTER (WHERE prod_area_ha IS NULL OR isnan(prod_area_ha)) AS missing_count, count(*) AS n, 'double' AS dtype FROM tr
    UNION ALL
    SELECT 'prod_has_record_by_jan31' AS feature, count(*) FILTER (WHERE prod_has_record_by_jan31 IS NULL) AS missing_count, count(*) AS n, 'boolean' AS dtype FROM tr
    UNION ALL
    SELECT 'spatial_shape_year' AS feature, count(*) FILTER (WHERE spatial_shape_year IS NULL) AS missing_count, count(*) AS n, 'int' AS dtype FROM tr
    UNION ALL
    SELECT 'spatial_centroid_lon' AS feature, count(*) FILTER (WHERE spatial_centroid_lon IS NULL OR isnan(spatial_centroid_lon)) AS missing_count, count(*) AS n, 'double' AS dtype FROM tr
    UNION ALL
    SELECT 'spatial_centroid_lat' AS feature, count(*) FILTER (WHERE spatial_centroid_lat IS NULL OR isnan(spatial_centroid_lat)) AS missing_count, count(*) AS n, 'double' AS dtype FROM tr
    UNION ALL
    SELECT 'spatial_area_ha_dissolved' AS feature, count(*) FILTER (WHERE spatial_area_ha_dissolved IS NULL OR isnan(spatial_area_ha_dissolved)) AS missing_count, count(*) AS n, 'double' AS dtype FROM tr
    UNION ALL
    SELECT 'spatial_perimeter_m_dissolved' AS feature, count(*) FILTER (WHERE spatial_perimeter_m_dissolved IS NULL OR isnan(spatial_perimeter_m_dissolved)) AS missing_count, count(*) AS n, 'double' AS dtype FROM tr
    UNION ALL
    SELECT 'spatial_geometry_valid' AS feature, count(*) FILTER (WHERE spatial_geometry_valid IS NULL) AS missing_count, count(*) AS n, 'boolean' AS dtype FROM tr
    UNION ALL
    SELECT 'spatial_geometry_empty' AS feature, count(*) FILTER (WHERE spatial_geometry_empty IS NULL) AS missing_count, count(*) AS n, 'boolean' AS dtype FROM tr
    UNION ALL
    SELECT 'spatial_has_record' AS feature, count(*) FILTER (WHERE spatial_has_record IS NULL) AS missing_count, count(*) AS n, 'boolean' AS dtype FROM tr
)
SELECT feature, missing_count, CASE WHEN n > 0 THEN missing_count / n END AS missing_rate, dtype
FROM per
