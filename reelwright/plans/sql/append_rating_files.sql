WITH split AS (
    SELECT file_id, unnest(string_split_regex(body, '\r?\n')[2:]) AS line
    FROM rating_files
),
typed AS (
    SELECT
        file_id,
        line,
        string_split(line, ',') AS fields,
        TRY_CAST(fields[1] AS BIGINT) AS user_id,
        TRY_CAST(fields[2] AS BIGINT) AS movie_id,
        TRY_CAST(fields[3] AS DOUBLE) AS rating,
        TRY_CAST(fields[4] AS BIGINT) AS rated_epoch,
        regexp_full_match(line, '([+-]?\d+)?,([+-]?\d+)?,([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)?,([+-]?\d+)?')
        AND (fields[1] = '' OR user_id IS NOT NULL)
        AND (fields[2] = '' OR movie_id IS NOT NULL)
        AND (fields[4] = '' OR rated_epoch IS NOT NULL) AS is_sound
    FROM split
    WHERE line <> ''
),
accounts AS (
    SELECT
        file_id,
        delivered_at,
        count(*) FILTER (is_sound) AS rows_loaded,
        count(*) FILTER (NOT is_sound) AS rows_rejected
    FROM rating_files LEFT JOIN typed USING (file_id)
    GROUP BY file_id, delivered_at
)
SELECT
    *,
    ((SELECT count(*) FROM ratings) + sum(rows_loaded) OVER (ORDER BY delivered_at, file_id))::BIGINT AS running_total
FROM accounts
