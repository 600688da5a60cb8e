-- The stored facts whose key is a real day.
SELECT *, try_strptime(date_key::VARCHAR, '%Y%m%d')::DATE AS full_date
FROM stored_ratings
WHERE date_key BETWEEN 10000101 AND 99991231 AND full_date IS NOT NULL
