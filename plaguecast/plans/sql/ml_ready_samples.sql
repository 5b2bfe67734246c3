-- Samples usable for modelling.
SELECT record_id, ninfas_tallo
FROM pest_samples
WHERE NOT flag_duplicado_exacto AND NOT flag_ninfas_posible_error_muestreo
  AND ninfas_tallo IS NOT NULL AND NOT isnan(ninfas_tallo)
