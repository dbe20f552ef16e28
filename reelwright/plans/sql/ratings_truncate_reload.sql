SELECT
    movie_id,
    count(*) AS n_rows,
    count(DISTINCT user_id) AS n_users,
    count(rating) AS n_rated,
    min(rated_epoch) AS first_epoch,
    max(rated_epoch) AS last_epoch
FROM ratings
GROUP BY movie_id
