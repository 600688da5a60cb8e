SELECT customer_id, row_number() OVER (ORDER BY customer_id) AS row_no
FROM staged_ratings
WHERE customer_id IS NOT NULL
GROUP BY customer_id
