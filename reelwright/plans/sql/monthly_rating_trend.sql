WITH months AS (
    SELECT
        movie_id,
        date_trunc('month', DATE '1970-01-01' + (rated_epoch // 86400)::INT)::DATE AS month_start,
        count(*) AS n,
        sum(rating) AS stars
    FROM ratings
    WHERE movie_id IS NOT NULL AND rating BETWEEN 0.5 AND 5 AND rated_epoch BETWEEN 0 AND 253402300799
    GROUP BY movie_id, month_start
)
SELECT
    movie_id,
    month_start,
    n AS n_ratings,
    stars / n AS mean_rating,
    (sum(n) OVER past_year)::BIGINT AS n_trailing,
    sum(stars) OVER past_year / sum(n) OVER past_year AS mean_trailing,
    (sum(n) OVER so_far)::BIGINT AS n_to_date,
    sum(stars) OVER so_far / sum(n) OVER so_far AS mean_to_date
FROM months
WINDOW
    past_year AS (PARTITION BY movie_id ORDER BY month_start RANGE INTERVAL 11 MONTHS PRECEDING),
    so_far AS (PARTITION BY movie_id ORDER BY month_start)
