WITH texts AS (
    UNPIVOT (SELECT vote_average, popularity, runtime, budget, revenue FROM film_metadata WHERE adult = 'False')
    ON * INTO NAME measure VALUE raw_value
),
numbers AS (
    SELECT 'rating' AS measure, rating AS x FROM ratings
    UNION ALL
    SELECT measure, TRY_CAST(raw_value AS DOUBLE)
    FROM texts
    WHERE regexp_full_match(raw_value, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
),
measures AS (
    SELECT unnest(['rating', 'vote_average', 'popularity', 'runtime', 'budget', 'revenue']) AS measure
)
SELECT
    measure,
    count(x) AS n_values,
    avg(x) AS mean_value,
    stddev_samp(x) AS std_value,
    min(x) AS min_value,
    quantile_cont(x, 0.25) AS p25,
    quantile_cont(x, 0.5) AS p50,
    quantile_cont(x, 0.75) AS p75,
    max(x) AS max_value
FROM measures LEFT JOIN (SELECT * FROM numbers WHERE isfinite(x)) USING (measure)
GROUP BY measure
