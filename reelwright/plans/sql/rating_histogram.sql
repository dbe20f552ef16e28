WITH finite AS (
    SELECT rating FROM ratings WHERE isfinite(rating)
),
span AS (
    SELECT
        min(rating) - if(min(rating) = max(rating), 0.5, 0) AS lo,
        max(rating) + if(min(rating) = max(rating), 0.5, 0) AS hi
    FROM finite
    HAVING count(*) > 0
),
bins AS (
    SELECT unnest(range(10))::INT AS bin_no, lo, hi FROM span
),
binned AS (
    SELECT least(floor(10 * (rating - (SELECT lo FROM span)) / (SELECT hi - lo FROM span)), 9)::INT AS bin_no, rating
    FROM finite
)
SELECT
    bin_no,
    lo + bin_no * (hi - lo) / 10 AS bin_low,
    lo + (bin_no + 1) * (hi - lo) / 10 AS bin_high,
    count(rating) AS n_ratings
FROM bins LEFT JOIN binned USING (bin_no)
GROUP BY bin_no, lo, hi
