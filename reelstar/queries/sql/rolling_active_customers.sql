SELECT days.full_date,
       count(DISTINCT customer_id) FILTER (days.full_date = rated.full_date) AS active_1d,
       count(DISTINCT customer_id) FILTER (days.full_date - rated.full_date < 7) AS active_7d,
       count(DISTINCT customer_id) AS active_30d
FROM (SELECT DISTINCT full_date FROM valid_rows) days
JOIN valid_rows rated ON rated.full_date BETWEEN days.full_date - 29 AND days.full_date
GROUP BY ALL
