SELECT
    user_id,
    movie_id,
    rating,
    CASE
        WHEN rated_epoch BETWEEN -62135596800 AND 253402300799 THEN make_timestamp(rated_epoch * 1000000)
    END AS rated_at
FROM ratings
