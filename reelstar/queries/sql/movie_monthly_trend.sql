SELECT movie_id, month_start, n AS total_ratings, (20000 * total + n) // (2 * n) / 10000 AS avg_rating,
       (sum(n) OVER so_far)::BIGINT AS ratings_to_date,
       (20000 * sum(total) OVER so_far + ratings_to_date) // (2 * ratings_to_date) / 10000 AS avg_to_date
FROM (
    SELECT movie_id, date_trunc('month', full_date)::DATE AS month_start, count(*) AS n, sum(rating_value) AS total
    FROM dated_facts
    GROUP BY ALL
)
WINDOW so_far AS (PARTITION BY movie_id ORDER BY month_start)
