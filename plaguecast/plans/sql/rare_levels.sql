-- uses: cv=categorical_values
-- Non-null categorical levels seen at most five times.
SELECT "column", value, count(*) AS "count" FROM cv WHERE value IS NOT NULL
GROUP BY 1, 2 HAVING count(*) <= 5
