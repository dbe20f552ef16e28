WITH audiences AS (
    SELECT user_id, movie_id, count(*) OVER (PARTITION BY movie_id) AS n_users
    FROM (SELECT DISTINCT user_id, movie_id FROM ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL)
),
pairs AS (
    SELECT
        a.movie_id,
        b.movie_id AS other_id,
        count(*) AS n_shared,
        count(*) / (a.n_users + b.n_users - count(*)) AS similarity
    FROM audiences AS a JOIN audiences AS b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
    GROUP BY a.movie_id, b.movie_id, a.n_users, b.n_users
    HAVING count(*) >= 3
)
SELECT
    movie_id,
    (row_number() OVER (PARTITION BY movie_id ORDER BY similarity DESC, other_id))::INT AS place,
    other_id,
    n_shared,
    similarity
FROM pairs
QUALIFY place <= 10
