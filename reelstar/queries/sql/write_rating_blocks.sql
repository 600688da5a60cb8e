SELECT DISTINCT movie_id, 0::BIGINT AS line_in_block, movie_id || ':' AS line_text FROM dated_facts
UNION ALL
SELECT movie_id, row_number() OVER (PARTITION BY movie_id ORDER BY full_date, customer_id),
       concat_ws(',', customer_id, rating_value, full_date)
FROM dated_facts
