WITH cells AS (
    SELECT 'adult' AS column_name, adult AS raw_value FROM film_metadata
    UNION ALL
    SELECT 'video', video FROM film_metadata WHERE adult = 'False'
    UNION ALL
    SELECT 'original_language', original_language FROM film_metadata WHERE adult = 'False'
)
SELECT
    column_name,
    raw_value,
    count(*) AS n_rows,
    (rank() OVER (PARTITION BY column_name ORDER BY count(*) DESC))::INT AS place
FROM cells
GROUP BY column_name, raw_value
