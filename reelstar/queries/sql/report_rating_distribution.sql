SELECT rating_value, count(*) AS cantidad,
       (20000 * count(*) + sum(count(*)) OVER ()) // (2 * sum(count(*)) OVER ()) / 100 AS porcentaje
FROM stored_ratings
GROUP BY rating_value
