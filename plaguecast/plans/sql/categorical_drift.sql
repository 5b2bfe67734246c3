-- uses: cv=categorical_values
-- Rows, missing values and cardinality per categorical feature and target year.
SELECT "column", target_rainy_year, count(*) AS "rows", count(*) FILTER (WHERE value IS NULL) AS missing,
       count(DISTINCT value) AS cardinality
FROM cv GROUP BY 1, 2
