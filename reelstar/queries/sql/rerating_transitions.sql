SELECT from_rating, to_rating, count(*) AS transitions, count(DISTINCT customer_id) AS customers,
       (20000 * sum(gap) + count(*)) // (2 * count(*)) / 10000 AS avg_days
FROM (
    SELECT customer_id, rating_value AS from_rating, lead(rating_value) OVER history AS to_rating,
           lead(full_date) OVER history - full_date AS gap
    FROM dated_facts
    WINDOW history AS (PARTITION BY customer_id, movie_id ORDER BY full_date)
)
WHERE to_rating IS NOT NULL
GROUP BY ALL
