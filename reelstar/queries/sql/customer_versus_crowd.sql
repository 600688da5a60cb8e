SELECT customer_id, count(*) AS movies, avg(rating) AS own_mean, avg(crowd) AS crowd_mean,
       avg(abs(rating - crowd)) AS mean_abs_gap
FROM (
    SELECT *, avg(rating) OVER (
        PARTITION BY movie_id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
    ) AS crowd
    FROM votes
)
WHERE crowd IS NOT NULL
GROUP BY ALL
