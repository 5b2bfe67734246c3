-- Clean outcome per lot and calendar year from May-October samples.
SELECT environmental_lot_key AS lot_key,
       CAST(extract(year FROM fecha) AS INTEGER) AS target_rainy_year,
       CASE WHEN count(*) FILTER (WHERE ninfas_tallo IS NOT NULL AND NOT isnan(ninfas_tallo)
                                  AND NOT flag_ninfas_posible_error_muestreo) = 0 THEN NULL
            WHEN bool_or(ninfas_tallo > 0.5 AND NOT isnan(ninfas_tallo)
                         AND NOT flag_ninfas_posible_error_muestreo) THEN 1
            ELSE 0 END AS clean_target,
       max(CASE WHEN isnan(ninfas_tallo) THEN NULL ELSE ninfas_tallo END)
           FILTER (WHERE NOT flag_ninfas_posible_error_muestreo) AS max_valid_ninfas
FROM pest_samples
WHERE environmental_lot_key IS NOT NULL AND fecha IS NOT NULL AND zafra IS NOT NULL
  AND NOT flag_duplicado_exacto AND extract(month FROM fecha) BETWEEN 5 AND 10
GROUP BY 1, 2
