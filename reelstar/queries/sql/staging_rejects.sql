SELECT staged.seq, staged.movie_id, staged.customer_id, staged.rating, staged.rating_date,
       CASE WHEN staged.movie_id IS NULL OR staged.customer_id IS NULL OR staged.rating IS NULL THEN 'missing_value'
            WHEN staged.date_key IS NULL THEN 'bad_date'
            WHEN staged.rating NOT BETWEEN 1 AND 5 THEN 'range'
            ELSE 'duplicate'
       END AS reason,
       IF(reason = 'duplicate', kept.seq, NULL) AS kept_seq
FROM dated_staging staged LEFT JOIN staged_facts kept USING (customer_id, movie_id, date_key)
WHERE staged.seq IS DISTINCT FROM kept.seq
