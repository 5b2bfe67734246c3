-- Rows, distinct lot codes and distinct farms per mill.
SELECT ingenio, count(*) AS "rows", count(DISTINCT lote) AS distinct_lotes,
       count(DISTINCT codigo_finca) AS distinct_fincas
FROM pest_samples
GROUP BY ingenio
