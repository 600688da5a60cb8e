SELECT movie_id, full_date, day_ratings, coalesce(sum(day_ratings) OVER earlier, 0)::BIGINT AS prior_ratings,
       (20000 * total + day_ratings) // (2 * day_ratings) / 10000 AS day_avg,
       (20000 * sum(total) OVER earlier + prior_ratings) // nullif(2 * prior_ratings, 0) / 10000 AS prior_avg
FROM (SELECT movie_id, full_date, count(*) AS day_ratings, sum(rating) AS total FROM staged_facts GROUP BY ALL)
WINDOW earlier AS (
    PARTITION BY movie_id ORDER BY full_date RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
)
QUALIFY day_ratings >= 5 AND 28 * day_ratings >= 5 * prior_ratings
