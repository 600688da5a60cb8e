SELECT *,
       IF(regexp_full_match(rating_date, '[1-9]\d{3}-\d\d-\d\d'), try_cast(rating_date AS DATE), NULL) AS full_date,
       strftime(full_date, '%Y%m%d')::INT AS date_key
FROM staged_ratings
