WITH gaps AS (
    SELECT *, full_date - lag(full_date) OVER (PARTITION BY customer_id ORDER BY full_date) AS gap FROM valid_rows
), numbered AS (
    SELECT *, count(*) FILTER (gap > 30) OVER (PARTITION BY customer_id ORDER BY full_date) AS spell FROM gaps
)
SELECT customer_id, min(full_date) AS first_date, max(full_date) AS last_date, count(*) AS total_ratings
FROM numbered
GROUP BY customer_id, spell
