-- Sample counts at each eligibility step with the sampling date range.
SELECT count(*) AS total_rows,
       count(*) FILTER (WHERE NOT flag_duplicado_exacto) AS no_dup,
       count(*) FILTER (WHERE NOT flag_duplicado_exacto AND NOT flag_ninfas_posible_error_muestreo
                          AND ninfas_tallo IS NOT NULL AND NOT isnan(ninfas_tallo)) AS ml_eligible,
       min(fecha) AS date_min, max(fecha) AS date_max
FROM pest_samples
