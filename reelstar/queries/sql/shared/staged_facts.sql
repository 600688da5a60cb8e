SELECT *, rating::TINYINT AS rating_value
FROM valid_rows
QUALIFY row_number() OVER (PARTITION BY customer_id, movie_id, full_date ORDER BY seq) = 1
