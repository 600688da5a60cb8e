SELECT date_key, count(*) AS row_count, count(DISTINCT customer_id) AS customers,
       sum(rating_value)::BIGINT AS rating_sum
FROM (
    SELECT date_key, customer_id, rating_value FROM stored_ratings WHERE date_key NOT BETWEEN 20040000 AND 20049999
    UNION ALL SELECT date_key, customer_id, rating_value FROM staged_facts WHERE year(full_date) = 2004
)
GROUP BY ALL
