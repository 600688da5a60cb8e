SELECT customer_id, count(*) AS total_calificaciones,
       (20000 * sum(rating) + count(*)) // (2 * count(*)) / 10000 AS rating_promedio,
       count(DISTINCT movie_id) AS movies, count(DISTINCT full_date) AS active_days,
       min(full_date) AS first_date, max(full_date) AS last_date
FROM staged_facts
GROUP BY ALL
