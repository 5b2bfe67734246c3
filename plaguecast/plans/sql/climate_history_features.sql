-- uses: spine=label_spine, yearly=rainy_season_climate
-- Average rainy-season climate of strictly earlier years per spine lot-year.
SELECT s.lot_key, s.target_rainy_year,
       count(y.climate_year) AS hist_rainy_year_count,
       CAST(sum(y.hist_rainy_pentads) AS BIGINT) AS hist_rainy_pentad_count,
       avg(y.annual_rainy_precip_sum_mm) AS hist_rainy_precip_sum_mm_mean,
       min(y.annual_rainy_precip_sum_mm) AS hist_rainy_precip_sum_mm_min,
       max(y.annual_rainy_precip_sum_mm) AS hist_rainy_precip_sum_mm_max,
       avg(y.annual_rainy_eto_sum_mm) AS hist_rainy_eto_sum_mm_mean,
       avg(y.annual_rainy_temp_mean_c) AS hist_rainy_temp_mean_c_mean,
       avg(y.annual_rainy_temp_max_c) AS hist_rainy_temp_max_c_mean,
       avg(y.annual_rainy_temp_min_c) AS hist_rainy_temp_min_c_mean,
       avg(y.annual_rainy_relative_humidity_pct) AS hist_rainy_relative_humidity_pct_mean,
       avg(y.annual_rainy_radiation_sum) AS hist_rainy_radiation_sum_mean,
       avg(y.annual_rainy_heat_index_max) AS hist_rainy_heat_index_max_mean,
       avg(y.annual_rainy_leaf_wetness_mean) AS hist_rainy_leaf_wetness_mean_mean
FROM spine s
LEFT JOIN yearly y ON y.lot_key = s.lot_key AND y.climate_year < s.target_rainy_year
GROUP BY s.lot_key, s.target_rainy_year
