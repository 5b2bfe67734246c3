-- Production close dates parsed when the whole text is an ISO date from 2000 on.
SELECT lote, zafra, cierre,
       CASE WHEN regexp_full_match(cierre, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 AND try_strptime(cierre, '%Y-%m-%d') >= TIMESTAMP '2000-01-01'
            THEN CAST(try_strptime(cierre, '%Y-%m-%d') AS DATE) END AS cierre_date
FROM lot_production
