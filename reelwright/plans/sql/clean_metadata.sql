SELECT
    row_pos,
    nullif(id, '')::BIGINT AS id,
    nullif(imdb_id, '') AS imdb_id,
    nullif(title, '') AS title,
    nullif(original_title, '') AS original_title,
    nullif(tagline, '') AS tagline,
    nullif(overview, '') AS overview,
    nullif(original_language, '') AS original_language,
    nullif(belongs_to_collection, '') AS belongs_to_collection,
    nullif(genres, '') AS genres,
    nullif(spoken_languages, '') AS spoken_languages,
    nullif(production_companies, '') AS production_companies,
    nullif(production_countries, '') AS production_countries,
    video IS NOT DISTINCT FROM 'True' AS video,
    nullif(budget, '')::BIGINT AS budget,
    nullif(revenue, '')::DOUBLE AS revenue,
    nullif(runtime, '')::DOUBLE AS runtime,
    nullif(popularity, '')::DOUBLE AS popularity,
    nullif(vote_average, '')::DOUBLE AS vote_average,
    nullif(vote_count, '')::BIGINT AS vote_count,
    nullif(release_date, '')::DATE AS release_date
FROM film_metadata
WHERE adult = 'False'
