SELECT full_date, count(on_time) AS on_time_ratings, count(*) - count(on_time) AS late_ratings,
       (20000 * sum(on_time) + count(on_time)) // (2 * count(on_time)) / 10000 AS avg_rating
FROM (SELECT full_date, IF(delivered_on - full_date <= 30, rating, NULL) AS on_time FROM valid_rows)
GROUP BY ALL
