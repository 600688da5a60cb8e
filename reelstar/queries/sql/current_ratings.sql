SELECT customer_id, movie_id, history[1] AS rating_value, date_key, len(history) AS times_rated,
       history[2] AS previous_rating
FROM (
    SELECT customer_id, movie_id, max(date_key) AS date_key, list(rating_value ORDER BY full_date DESC) AS history
    FROM staged_facts
    GROUP BY ALL
)
