SELECT customer_id, movie_id, date_key, rating_value, 'stored' AS origin FROM stored_ratings
UNION ALL
SELECT customer_id, movie_id, date_key, rating_value, 'inserted'
FROM staged_facts ANTI JOIN stored_ratings USING (customer_id, movie_id, date_key)
