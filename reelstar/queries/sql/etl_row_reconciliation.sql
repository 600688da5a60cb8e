WITH records AS (
    SELECT file_no, line_no,
           CASE WHEN movie_id IS NULL THEN 'no_movie'
                WHEN date_key IS NULL THEN 'bad_date'
                WHEN rating NOT BETWEEN 1 AND 5 THEN 'out_of_range'
                WHEN row_number() OVER same_key > 1 THEN 'duplicate'
                ELSE 'loaded'
           END AS fate
    FROM rating_records
    WINDOW same_key AS (PARTITION BY customer_id, movie_id, date_key, rating BETWEEN 1 AND 5 ORDER BY seq)
)
SELECT file_no, count(*) AS line_count, count(*) FILTER (body = '') AS blank, count(reason) AS malformed,
       count(*) FILTER (is_header AND reason IS NULL) AS headers,
       count(*) FILTER (fate = 'no_movie') AS no_movie, count(*) FILTER (fate = 'bad_date') AS bad_date,
       count(*) FILTER (fate = 'out_of_range') AS out_of_range,
       count(*) FILTER (fate = 'duplicate') AS duplicates, count(*) FILTER (fate = 'loaded') AS loaded
FROM classified_lines LEFT JOIN records USING (file_no, line_no)
GROUP BY ALL
