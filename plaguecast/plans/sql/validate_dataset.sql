-- uses: ds=training_dataset
-- Ordered validation checks; a check after the first failure is not run (NULL).
WITH labelled AS (
    SELECT * FROM ds WHERE CAST(target_rainy_year AS VARCHAR) IN
        ('2015', '2016', '2017', '2018', '2019', '2020', '2022', '2023', '2024', '2025')
), results AS (
    SELECT 1 AS check_order, 'required_columns' AS check_name, TRUE AS ok
    UNION ALL
    SELECT 2, 'id_not_null', (SELECT count(*) FILTER (WHERE record_id IS NULL) = 0 FROM ds)
    UNION ALL
    SELECT 3, 'id_unique', (SELECT count(DISTINCT record_id) = count(*) FROM ds)
    UNION ALL
    SELECT 4, 'target_present', (SELECT count(*) FILTER (WHERE target IS NULL) = 0 FROM labelled)
    UNION ALL
    SELECT 5, 'target_binary', (SELECT coalesce(bool_and(target IN (0, 1)), TRUE) FROM labelled)
    UNION ALL
    SELECT 6, 'periods_present',
           (SELECT count(DISTINCT CAST(target_rainy_year AS VARCHAR)) = 10 FROM labelled)
)
SELECT CAST(check_order AS INTEGER) AS check_order, check_name,
       CASE WHEN coalesce(bool_and(ok) OVER (ORDER BY check_order
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), TRUE) THEN ok END AS passed,
       CASE WHEN NOT ok AND coalesce(bool_and(ok) OVER (ORDER BY check_order
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), TRUE)
            THEN 'failed' END AS detail
FROM results
