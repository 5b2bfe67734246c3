-- The twenty smallest distinct lot codes, alone and with the farm code.
SELECT 'lote' AS kind, CAST(row_number() OVER (ORDER BY k) AS INTEGER) AS rank, k AS lot_key
FROM (SELECT DISTINCT trim(lote) AS k FROM pest_samples WHERE lote IS NOT NULL
      ORDER BY k LIMIT 20)
UNION ALL
SELECT 'farm_lot', CAST(row_number() OVER (ORDER BY k) AS INTEGER), k
FROM (SELECT DISTINCT trim(codigo_finca) || '-' || trim(lote) AS k FROM pest_samples
      WHERE lote IS NOT NULL AND codigo_finca IS NOT NULL ORDER BY k LIMIT 20)
