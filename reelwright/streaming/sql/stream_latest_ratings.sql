SELECT user_id, movie_id, rating, rated_epoch
FROM ratings
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating BETWEEN 0.5 AND 5
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_epoch DESC NULLS LAST, rating DESC) = 1
