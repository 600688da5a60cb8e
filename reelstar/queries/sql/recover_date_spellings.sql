WITH readings AS (
    SELECT rating_date, full_date AS standard,
           try_strptime(rating_date, ['%Y-%m-%d', '%Y/%m/%d', '%Y%m%d', '%m/%d/%Y'])::DATE AS day,
           year(day) BETWEEN 1000 AND 9999 AND rating_date IN (
               strftime(day, '%Y-%m-%d'), strftime(day, '%Y/%m/%d'), strftime(day, '%Y%m%d'), strftime(day, '%m/%d/%Y')
           ) AS is_exact
    FROM dated_staging
)
SELECT IF(is_exact, try_cast(strftime(day, '%Y%m%d') AS INT), NULL) AS date_key, count(*) AS row_count,
       count(*) FILTER (is_exact AND standard IS NULL) AS recovered_rows, count(DISTINCT rating_date) AS spellings
FROM readings
GROUP BY ALL
