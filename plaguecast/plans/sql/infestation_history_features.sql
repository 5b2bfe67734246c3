-- uses: spine=label_spine, outcomes=yearly_outcomes
-- Infestation history of each spine lot-year from strictly earlier calendar years.
SELECT s.lot_key, s.target_rainy_year,
       (SELECT max(o.clean_target) FROM outcomes o
         WHERE o.lot_key = s.lot_key AND o.target_rainy_year = s.target_rainy_year - 1)
           AS plague_prev_year,
       (SELECT CAST(sum(o.clean_target) AS BIGINT) FROM outcomes o
         WHERE o.lot_key = s.lot_key
           AND o.target_rainy_year BETWEEN s.target_rainy_year - 3 AND s.target_rainy_year - 1)
           AS plague_count_last3,
       (SELECT count(o.clean_target) FROM outcomes o
         WHERE o.lot_key = s.lot_key
           AND o.target_rainy_year BETWEEN s.target_rainy_year - 3 AND s.target_rainy_year - 1)
           AS plague_known_years_last3,
       (SELECT CAST(sum(o.clean_target) AS BIGINT) FROM outcomes o
         WHERE o.lot_key = s.lot_key AND o.target_rainy_year < s.target_rainy_year)
           AS plague_count_all_prior,
       (SELECT count(o.clean_target) FROM outcomes o
         WHERE o.lot_key = s.lot_key AND o.target_rainy_year < s.target_rainy_year)
           AS plague_known_years_all_prior,
       (SELECT avg(o.max_valid_ninfas) FROM outcomes o
         WHERE o.lot_key = s.lot_key AND o.target_rainy_year < s.target_rainy_year)
           AS plague_prior_mean_max_valid_ninfas,
       (SELECT max(o.max_valid_ninfas) FROM outcomes o
         WHERE o.lot_key = s.lot_key AND o.target_rainy_year < s.target_rainy_year)
           AS plague_prior_max_valid_ninfas
FROM spine s
