-- Key and not-null violations of the loaded sample table.
SELECT 'primary_key' AS constraint_name, CAST(NULL AS VARCHAR) AS "column",
       record_id AS key_value, count(*) AS "rows"
FROM pest_samples GROUP BY record_id HAVING count(*) > 1
UNION ALL
SELECT 'source_unique', NULL,
       source_file || '|' || source_sheet || '|' || CAST(source_row AS VARCHAR), count(*)
FROM pest_samples GROUP BY source_file, source_sheet, source_row HAVING count(*) > 1
UNION ALL
SELECT 'not_null', c.name, NULL, c.n
FROM (UNPIVOT (
        SELECT count(*) FILTER (WHERE record_id IS NULL) AS record_id,
               count(*) FILTER (WHERE source_file IS NULL) AS source_file,
               count(*) FILTER (WHERE source_sheet IS NULL) AS source_sheet,
               count(*) FILTER (WHERE source_row IS NULL) AS source_row,
               count(*) FILTER (WHERE lote_candidato_repeticiones IS NULL) AS lote_candidato_repeticiones,
               count(*) FILTER (WHERE dedupe_fingerprint IS NULL) AS dedupe_fingerprint,
               count(*) FILTER (WHERE observation_key IS NULL) AS observation_key,
               count(*) FILTER (WHERE cleaning_version IS NULL) AS cleaning_version,
               count(*) FILTER (WHERE ingested_at_utc IS NULL) AS ingested_at_utc,
               count(*) FILTER (WHERE qa_flag_count IS NULL) AS qa_flag_count,
               count(*) FILTER (WHERE qa_status IS NULL) AS qa_status
        FROM pest_samples)
      ON COLUMNS(*) INTO NAME name VALUE n) c
WHERE c.n > 0
