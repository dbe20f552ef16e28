WITH films AS (
    SELECT *, TRY_CAST(id AS BIGINT) AS movie_id
    FROM film_metadata
    WHERE adult = 'False' AND regexp_full_match(id, ' *[+-]?[0-9]+ *') AND movie_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY row_pos) = 1
),
film_genres AS (
    SELECT DISTINCT movie_id, title, unnest(regexp_extract_all(genres, '''name'': ''([^'']*)''', 1)) AS genre
    FROM films
),
rated AS (
    SELECT movie_id, count(*) AS n_ratings, avg(rating) AS mean_rating
    FROM ratings
    WHERE user_id IS NOT NULL AND rating IN (0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5)
    GROUP BY movie_id
    HAVING count(*) >= 20
)
SELECT
    genre,
    (row_number() OVER (PARTITION BY genre ORDER BY mean_rating DESC, n_ratings DESC, movie_id))::INT AS place,
    movie_id,
    title,
    n_ratings,
    mean_rating
FROM film_genres JOIN rated USING (movie_id)
WHERE genre <> ''
QUALIFY place <= 10
