SELECT ['day', 'month', 'quarter', 'year', 'all'][bit_count(grouping(year, quarter, month, day)) + 1] AS level,
       year, quarter, month, day, count(*) AS total_ratings,
       (20000 * sum(rating_value) + count(*)) // (2 * count(*)) / 10000 AS avg_rating,
       count(DISTINCT customer_id) AS usuarios_activos, count(DISTINCT movie_id) AS peliculas_calificadas
FROM (
    SELECT *, year(full_date)::SMALLINT AS year, quarter(full_date)::TINYINT AS quarter,
           month(full_date)::TINYINT AS month, day(full_date)::TINYINT AS day
    FROM dated_facts
)
GROUP BY ROLLUP (year, quarter, month, day)
HAVING count(*) > 0
