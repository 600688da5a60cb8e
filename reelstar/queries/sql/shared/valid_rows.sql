SELECT *
FROM dated_staging
WHERE movie_id IS NOT NULL AND customer_id IS NOT NULL AND rating BETWEEN 1 AND 5 AND full_date IS NOT NULL
