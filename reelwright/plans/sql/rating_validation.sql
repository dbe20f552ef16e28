WITH judged AS (
    SELECT
        *,
        CASE
            WHEN user_id IS NULL OR movie_id IS NULL OR rating IS NULL OR rated_epoch IS NULL THEN 'missing'
            WHEN NOT rating IN (0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5) THEN 'off_scale'
            WHEN rated_epoch <= 0 OR rated_epoch >= 4102444800 THEN 'bad_time'
            WHEN count(*) > 1 THEN 'repeated'
        END AS reason,
        count(*) AS n_copies
    FROM ratings
    GROUP BY user_id, movie_id, rating, rated_epoch
)
SELECT * EXCLUDE (n_copies), n_copies - if(reason = 'repeated', 1, 0) AS n_rejected
FROM judged
WHERE reason IS NOT NULL
