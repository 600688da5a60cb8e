SELECT row_number() OVER (ORDER BY seq) AS row_no, customer_id, movie_id, date_key, rating AS rating_value
FROM dated_staging
WHERE customer_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL AND date_key IS NOT NULL
