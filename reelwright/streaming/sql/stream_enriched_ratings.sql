WITH films AS (
    SELECT *, TRY_CAST(id AS BIGINT) AS movie_id
    FROM film_metadata
    WHERE adult = 'False' AND regexp_full_match(id, ' *[+-]?[0-9]+ *') AND movie_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY row_pos) = 1
)
SELECT
    ratings.*,
    films.movie_id IS NOT NULL AS known_film,
    imdb_id,
    title,
    original_language,
    CASE
        WHEN regexp_full_match(release_date, ' *[0-9]{4}-[0-9]{2}-[0-9]{2} *')
        THEN nullif(year(TRY_CAST(release_date AS DATE)), 0)::INT
    END AS release_year
FROM ratings LEFT JOIN films ON ratings.movie_id = films.movie_id
