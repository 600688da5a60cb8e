SELECT (row_number() OVER (ORDER BY count(*) DESC, customer_id))::INT AS place, customer_id,
       count(*) AS total_calificaciones,
       (20000 * sum(rating_value) + count(*)) // (2 * count(*)) / 10000 AS rating_promedio
FROM stored_ratings
GROUP BY customer_id
QUALIFY place <= 10
