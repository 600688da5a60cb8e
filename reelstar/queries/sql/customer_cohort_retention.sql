WITH cohorts AS (
    SELECT customer_id, date_trunc('month', min(full_date))::DATE AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM valid_rows
    GROUP BY customer_id
)
SELECT cohort_month, date_diff('month', cohort_month, full_date)::INT AS months_since,
       count(DISTINCT customer_id) AS active_customers, cohort_size,
       (20000 * active_customers + cohort_size) // (2 * cohort_size) / 100 AS retention_pct
FROM valid_rows JOIN cohorts USING (customer_id)
GROUP BY cohort_month, months_since, cohort_size
