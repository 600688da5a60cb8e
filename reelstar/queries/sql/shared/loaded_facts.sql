SELECT numbers[1] AS customer_id, numbers[2] AS movie_id, numbers[3]::INT AS date_key,
       numbers[4]::TINYINT AS rating_value
FROM export_lines
WHERE table_name = 'fact_rating' AND reason IS NULL
