WITH marked AS (
    SELECT *, rated_epoch - lag(rated_epoch) OVER (PARTITION BY user_id ORDER BY rated_epoch) > 1800 AS follows_pause
    FROM ratings
    WHERE user_id IS NOT NULL AND rated_epoch BETWEEN 0 AND 253402300799
),
numbered AS (
    SELECT *, count(*) FILTER (follows_pause) OVER (PARTITION BY user_id ORDER BY rated_epoch) AS session_no
    FROM marked
)
SELECT
    user_id,
    min(rated_epoch) AS first_epoch,
    max(rated_epoch) AS last_epoch,
    count(*) AS n_rows,
    count(DISTINCT movie_id) AS n_films
FROM numbered
GROUP BY user_id, session_no
