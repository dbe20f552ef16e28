WITH films AS (
    SELECT *, TRY_CAST(id AS BIGINT) AS movie_id
    FROM film_metadata
    WHERE adult = 'False' AND regexp_full_match(id, ' *[+-]?[0-9]+ *') AND movie_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY row_pos) = 1
),
latest AS (
    SELECT movie_id, rating
    FROM ratings
    WHERE user_id IS NOT NULL AND rating BETWEEN 0.5 AND 5
    QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_epoch DESC NULLS LAST, rating DESC) = 1
),
votes AS (
    SELECT movie_id, TRY_CAST(vote_average AS DOUBLE) AS vote
    FROM films
    WHERE regexp_full_match(vote_average, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
        AND isfinite(vote) AND vote <> 0
)
SELECT
    movie_id,
    title,
    count(rating) AS n_users,
    avg(rating) AS mean_rating,
    median(rating) AS median_rating,
    stddev_samp(rating) AS std_rating,
    2 * avg(rating) / vote AS vote_ratio
FROM films LEFT JOIN votes USING (movie_id) LEFT JOIN latest USING (movie_id)
GROUP BY movie_id, title, vote
