SELECT
    CASE
        WHEN rated_epoch BETWEEN 0 AND 253402300799 THEN DATE '1970-01-01' + (rated_epoch // 86400)::INT
    END AS rating_day,
    count(*) AS n_rows,
    count(*) FILTER (user_id IS NULL OR movie_id IS NULL OR rating IS NULL OR rated_epoch IS NULL) AS n_incomplete,
    count(*) FILTER (NOT rating IN (0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5)) AS n_off_scale,
    avg(rating) FILTER (rating IN (0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5)) AS mean_rating
FROM ratings
GROUP BY rating_day
