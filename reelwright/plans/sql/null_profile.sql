WITH counts AS (
    SELECT 'film_metadata' AS table_name, (SELECT count(*) FROM film_metadata) AS n_rows, *
    FROM (
        UNPIVOT (SELECT count(COLUMNS(* EXCLUDE (row_pos))) FROM film_metadata)
        ON * INTO NAME column_name VALUE n_filled
    )
    UNION ALL
    SELECT 'ratings', (SELECT count(*) FROM ratings), *
    FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM ratings) ON * INTO NAME column_name VALUE n_filled)
)
SELECT table_name, column_name, n_rows - n_filled AS n_null, n_filled, n_null / nullif(n_rows, 0) AS null_share
FROM counts
