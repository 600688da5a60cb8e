WITH facts AS (
    SELECT * FROM rating_records
    WHERE movie_id IS NOT NULL AND date_key IS NOT NULL AND rating BETWEEN 1 AND 5
    QUALIFY row_number() OVER (PARTITION BY customer_id, movie_id, date_key ORDER BY seq) = 1
)
(SELECT 'top_movies' AS report, movie_id AS item, count(*) AS total_ratings,
        (20000 * sum(rating) + count(*)) // (2 * count(*)) / 10000 AS figure
 FROM facts SEMI JOIN usable_titles USING (movie_id)
 GROUP BY ALL ORDER BY figure DESC, total_ratings DESC, item LIMIT 10)
UNION ALL
(SELECT 'distribution', rating, count(*),
        (20000 * count(*) + sum(count(*)) OVER ()) // (2 * sum(count(*)) OVER ()) / 100
 FROM facts GROUP BY rating)
UNION ALL
(SELECT 'yearly', year(full_date), count(*), (20000 * sum(rating) + count(*)) // (2 * count(*)) / 10000
 FROM facts GROUP BY ALL)
UNION ALL
(SELECT 'top_users', customer_id, count(*), (20000 * sum(rating) + count(*)) // (2 * count(*)) / 10000
 FROM facts GROUP BY ALL ORDER BY count(*) DESC, customer_id LIMIT 10)
