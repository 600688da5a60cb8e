SELECT file_no, movie_id, count(*) AS record_count, count(DISTINCT customer_id) AS customers,
       count(full_date) AS valid_dates
FROM rating_records
GROUP BY ALL
