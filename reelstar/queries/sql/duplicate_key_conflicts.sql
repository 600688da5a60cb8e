SELECT customer_id, movie_id, date_key, count(*) AS copies, arg_min(rating, seq) AS kept_rating,
       arg_max(rating, seq) AS last_rating, string_agg(rating, ',' ORDER BY seq) AS ratings
FROM valid_rows
GROUP BY ALL
HAVING count(DISTINCT rating) > 1
