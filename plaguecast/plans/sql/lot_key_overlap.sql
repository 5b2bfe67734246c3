-- How sample lot keys match the keys of the other tables.
WITH pairs AS (
    SELECT 'lote' AS left_column, 'lot_production' AS right_table, 'lote' AS right_column,
           (SELECT list(DISTINCT trim(lote)) FROM pest_samples WHERE lote IS NOT NULL) AS l,
           (SELECT list(DISTINCT trim(lote)) FROM lot_production WHERE lote IS NOT NULL) AS r
    UNION ALL
    SELECT 'lote', 'lot_climate_pentads', 'cod_cg',
           (SELECT list(DISTINCT trim(lote)) FROM pest_samples WHERE lote IS NOT NULL),
           (SELECT list(DISTINCT trim(cod_cg)) FROM lot_climate_pentads WHERE cod_cg IS NOT NULL)
    UNION ALL
    SELECT 'productivity_lot_key', 'lot_production', 'lote',
           (SELECT list(DISTINCT trim(productivity_lot_key)) FROM pest_samples
             WHERE productivity_lot_key IS NOT NULL),
           (SELECT list(DISTINCT trim(lote)) FROM lot_production WHERE lote IS NOT NULL)
    UNION ALL
    SELECT 'environmental_lot_key', 'lot_climate_pentads', 'cod_cg',
           (SELECT list(DISTINCT trim(environmental_lot_key)) FROM pest_samples
             WHERE environmental_lot_key IS NOT NULL),
           (SELECT list(DISTINCT trim(cod_cg)) FROM lot_climate_pentads WHERE cod_cg IS NOT NULL)
    UNION ALL
    SELECT 'environmental_lot_key', 'lot_shapes', 'environmental_lot_key',
           (SELECT list(DISTINCT trim(environmental_lot_key)) FROM pest_samples
             WHERE environmental_lot_key IS NOT NULL),
           (SELECT list(DISTINCT trim(environmental_lot_key)) FROM lot_shapes
             WHERE environmental_lot_key IS NOT NULL)
)
SELECT left_column, right_table, right_column,
       CAST(len(l) AS BIGINT) AS left_keys, CAST(len(r) AS BIGINT) AS right_keys,
       CAST(len(list_intersect(l, r)) AS BIGINT) AS exact_matches,
       CAST(len(l) - len(list_intersect(l, r)) AS BIGINT) AS left_only,
       CAST(len(r) - len(list_intersect(l, r)) AS BIGINT) AS right_only
FROM pairs
