SELECT customer_id, movie_id, date_key, rating_value, seq FROM staged_facts
