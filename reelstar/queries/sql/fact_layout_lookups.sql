WITH found AS (
    SELECT 'all' AS lookup, * FROM stored_ratings
    UNION ALL SELECT 'date', * FROM stored_ratings WHERE date_key BETWEEN 20041001 AND 20041231
    UNION ALL SELECT 'rating', * FROM stored_ratings WHERE rating_value = 1
    UNION ALL SELECT 'movie', * FROM stored_ratings
        WHERE movie_id = (SELECT movie_id FROM stored_ratings GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
    UNION ALL SELECT 'release', * FROM stored_ratings
        WHERE movie_id IN (SELECT movie_id FROM stored_movies WHERE year_of_release BETWEEN 1990 AND 1999)
)
SELECT lookup, count(customer_id) AS row_count, count(DISTINCT customer_id) AS customers,
       coalesce(sum(rating_value), 0)::BIGINT AS rating_sum
FROM (SELECT unnest(['all', 'date', 'rating', 'movie', 'release']) AS lookup) LEFT JOIN found USING (lookup)
GROUP BY ALL
