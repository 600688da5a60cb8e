WITH totals AS (
    SELECT 'movie' AS subject, movie_id AS id, count(*) AS n, sum(rating_value) AS total
    FROM stored_ratings GROUP BY ALL
    UNION ALL
    SELECT 'customer', customer_id, count(*), sum(rating_value) FROM stored_ratings GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY subject ORDER BY n DESC, id) AS place,
           count(*) OVER (PARTITION BY subject) AS everybody, sum(n) OVER (PARTITION BY subject) AS everything
    FROM totals
), tenths AS (
    SELECT subject, (10 * (place - 1) // everybody + 1)::INT AS decile, everything, count(*) AS members,
           sum(n)::BIGINT AS total_ratings, (20000 * sum(total) + sum(n)) // (2 * sum(n)) / 10000 AS avg_rating
    FROM ranked
    GROUP BY ALL
)
SELECT * EXCLUDE (everything),
       (20000 * sum(total_ratings) OVER so_far + everything) // (2 * everything) / 100 AS cumulative_pct
FROM tenths
WINDOW so_far AS (PARTITION BY subject ORDER BY decile)
