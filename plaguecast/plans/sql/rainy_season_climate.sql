-- uses: spine=label_spine
-- June-October climate per spine lot and calendar year.
SELECT cod_cg AS lot_key, CAST(extract(year FROM fecha_inicio) AS INTEGER) AS climate_year,
       count(*) AS hist_rainy_pentads,
       sum(precipitacion_sum) AS annual_rainy_precip_sum_mm,
       sum(eto_sum) AS annual_rainy_eto_sum_mm,
       avg(temperatura_mean) AS annual_rainy_temp_mean_c,
       avg(temperatura_max) AS annual_rainy_temp_max_c,
       avg(temperatura_min) AS annual_rainy_temp_min_c,
       avg(humedad_relativa) AS annual_rainy_relative_humidity_pct,
       sum(radiacion_sum) AS annual_rainy_radiation_sum,
       max(indice_calor_max) AS annual_rainy_heat_index_max,
       avg(mojadura_mean) AS annual_rainy_leaf_wetness_mean
FROM lot_climate_pentads
WHERE mes BETWEEN 6 AND 10 AND cod_cg IN (SELECT lot_key FROM spine)
GROUP BY 1, 2
