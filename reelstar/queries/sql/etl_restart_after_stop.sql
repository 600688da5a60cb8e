SELECT movie_id, count(*) AS row_count, count(DISTINCT customer_id) AS customers,
       min(date_key) AS first_date_key, max(date_key) AS last_date_key
FROM rating_records
WHERE movie_id IS NOT NULL AND date_key IS NOT NULL
GROUP BY ALL
