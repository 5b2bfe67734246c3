-- Profile of every source table: columns, rows, date range of its first date-like column
-- and the lot-key profile (columns picked by name as the job picks them).
SELECT 'pest_samples' AS table_name,
       CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = 'pest_samples') AS INTEGER) AS column_count,
       count(*) AS row_count, 'fecha_raw' AS date_column,
       min(CASE WHEN regexp_full_match(fecha_raw, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(fecha_raw, '%Y-%m-%d') AS DATE) END) AS date_min, max(CASE WHEN regexp_full_match(fecha_raw, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(fecha_raw, '%Y-%m-%d') AS DATE) END) AS date_max,
       'lote' AS lot_key_column,
       count(DISTINCT trim(CAST(lote AS VARCHAR))) AS distinct_lots,
       CAST(min(length(trim(CAST(lote AS VARCHAR)))) AS INTEGER) AS key_len_min,
       CAST(max(length(trim(CAST(lote AS VARCHAR)))) AS INTEGER) AS key_len_max
FROM pest_samples
UNION ALL
SELECT 'pest_sample_batch' AS table_name,
       CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = 'pest_sample_batch') AS INTEGER) AS column_count,
       count(*) AS row_count, 'fecha_raw' AS date_column,
       min(CASE WHEN regexp_full_match(fecha_raw, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(fecha_raw, '%Y-%m-%d') AS DATE) END) AS date_min, max(CASE WHEN regexp_full_match(fecha_raw, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(fecha_raw, '%Y-%m-%d') AS DATE) END) AS date_max,
       'lote' AS lot_key_column,
       count(DISTINCT trim(CAST(lote AS VARCHAR))) AS distinct_lots,
       CAST(min(length(trim(CAST(lote AS VARCHAR)))) AS INTEGER) AS key_len_min,
       CAST(max(length(trim(CAST(lote AS VARCHAR)))) AS INTEGER) AS key_len_max
FROM pest_sample_batch
UNION ALL
SELECT 'lot_climate_pentads' AS table_name,
       CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = 'lot_climate_pentads') AS INTEGER) AS column_count,
       count(*) AS row_count, 'fecha_inicio' AS date_column,
       min(fecha_inicio) AS date_min, max(fecha_inicio) AS date_max,
       'cod_cg' AS lot_key_column,
       count(DISTINCT trim(CAST(cod_cg AS VARCHAR))) AS distinct_lots,
       CAST(min(length(trim(CAST(cod_cg AS VARCHAR)))) AS INTEGER) AS key_len_min,
       CAST(max(length(trim(CAST(cod_cg AS VARCHAR)))) AS INTEGER) AS key_len_max
FROM lot_climate_pentads
UNION ALL
SELECT 'lot_production' AS table_name,
       CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = 'lot_production') AS INTEGER) AS column_count,
       count(*) AS row_count, 'cierre' AS date_column,
       min(CASE WHEN regexp_full_match(cierre, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(cierre, '%Y-%m-%d') AS DATE) END) AS date_min, max(CASE WHEN regexp_full_match(cierre, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(cierre, '%Y-%m-%d') AS DATE) END) AS date_max,
       'lote' AS lot_key_column,
       count(DISTINCT trim(CAST(lote AS VARCHAR))) AS distinct_lots,
       CAST(min(length(trim(CAST(lote AS VARCHAR)))) AS INTEGER) AS key_len_min,
       CAST(max(length(trim(CAST(lote AS VARCHAR)))) AS INTEGER) AS key_len_max
FROM lot_production
UNION ALL
SELECT 'lot_shapes' AS table_name,
       CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = 'lot_shapes') AS INTEGER) AS column_count,
       count(*) AS row_count, CAST(NULL AS VARCHAR) AS date_column,
       min(CAST(NULL AS DATE)) AS date_min, max(CAST(NULL AS DATE)) AS date_max,
       CAST(NULL AS VARCHAR) AS lot_key_column,
       count(DISTINCT CAST(NULL AS VARCHAR)) AS distinct_lots,
       CAST(min(length(CAST(NULL AS VARCHAR))) AS INTEGER) AS key_len_min,
       CAST(max(length(CAST(NULL AS VARCHAR))) AS INTEGER) AS key_len_max
FROM lot_shapes
UNION ALL
SELECT 'enso_outlook' AS table_name,
       CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = 'enso_outlook') AS INTEGER) AS column_count,
       count(*) AS row_count, CAST(NULL AS VARCHAR) AS date_column,
       min(CAST(NULL AS DATE)) AS date_min, max(CAST(NULL AS DATE)) AS date_max,
       CAST(NULL AS VARCHAR) AS lot_key_column,
       count(DISTINCT CAST(NULL AS VARCHAR)) AS distinct_lots,
       CAST(min(length(CAST(NULL AS VARCHAR))) AS INTEGER) AS key_len_min,
       CAST(max(length(CAST(NULL AS VARCHAR))) AS INTEGER) AS key_len_max
FROM enso_outlook
UNION ALL
SELECT 'enso_monthly' AS table_name,
       CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = 'enso_monthly') AS INTEGER) AS column_count,
       count(*) AS row_count, CAST(NULL AS VARCHAR) AS date_column,
       min(CAST(NULL AS DATE)) AS date_min, max(CAST(NULL AS DATE)) AS date_max,
       CAST(NULL AS VARCHAR) AS lot_key_column,
       count(DISTINCT CAST(NULL AS VARCHAR)) AS distinct_lots,
       CAST(min(length(CAST(NULL AS VARCHAR))) AS INTEGER) AS key_len_min,
       CAST(max(length(CAST(NULL AS VARCHAR))) AS INTEGER) AS key_len_max
FROM enso_monthly
UNION ALL
SELECT 'saved_scores' AS table_name,
       CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = 'saved_scores') AS INTEGER) AS column_count,
       count(*) AS row_count, CAST(NULL AS VARCHAR) AS date_column,
       min(CAST(NULL AS DATE)) AS date_min, max(CAST(NULL AS DATE)) AS date_max,
       CAST(NULL AS VARCHAR) AS lot_key_column,
       count(DISTINCT CAST(NULL AS VARCHAR)) AS distinct_lots,
       CAST(min(length(CAST(NULL AS VARCHAR))) AS INTEGER) AS key_len_min,
       CAST(max(length(CAST(NULL AS VARCHAR))) AS INTEGER) AS key_len_max
FROM saved_scores
