-- uses: cv=categorical_values
-- The 25 commonest values per categorical feature, NULL after the other values.
SELECT "column", CAST(rank AS INTEGER) AS rank, value, n AS "count", n / total AS rate FROM (
    SELECT "column", value, count(*) AS n, sum(count(*)) OVER (PARTITION BY "column") AS total,
           row_number() OVER (PARTITION BY "column" ORDER BY count(*) DESC,
                              value ASC NULLS LAST) AS rank
    FROM cv GROUP BY 1, 2)
WHERE rank <= 25
