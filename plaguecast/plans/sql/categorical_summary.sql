-- uses: cv=categorical_values
-- Per categorical feature: missing values, cardinality, rare levels and the top value.
WITH counts AS (SELECT "column", value, count(*) AS n FROM cv GROUP BY 1, 2),
top AS (
    SELECT "column", value AS top_value, n AS top_count FROM (
        SELECT *, row_number() OVER (PARTITION BY "column" ORDER BY n DESC, value ASC NULLS LAST) AS r
        FROM counts) WHERE r = 1
)
SELECT c."column",
       CASE WHEN c."column" = 'prod_no_corte' THEN 'int' ELSE 'string' END AS dtype,
       CAST(sum(n) AS BIGINT) AS "rows",
       CAST(coalesce(sum(n) FILTER (WHERE value IS NULL), 0) AS BIGINT) AS missing,
       coalesce(sum(n) FILTER (WHERE value IS NULL), 0) / sum(n) AS missing_rate,
       count(value) AS cardinality,
       count(*) FILTER (WHERE value IS NOT NULL AND n <= 5) AS rare_level_count,
       CAST(coalesce(sum(n) FILTER (WHERE value IS NOT NULL AND n <= 5), 0) AS BIGINT) AS rare_row_count,
       any_value(t.top_value) AS top_value, CAST(any_value(t.top_count) AS BIGINT) AS top_count,
       any_value(t.top_count) / sum(n) AS top_rate
FROM counts c JOIN top t USING ("column")
GROUP BY c."column"
