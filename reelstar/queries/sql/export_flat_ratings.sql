SELECT customer_id, movie_id, date_key, fact.rating_value, title IS NOT NULL AS listed, title, year_of_release,
       full_date, year(full_date)::SMALLINT AS year, quarter(full_date)::TINYINT AS quarter,
       month(full_date)::TINYINT AS month, day(full_date)::TINYINT AS day, week(full_date)::TINYINT AS week_of_year
FROM stored_ratings fact
LEFT JOIN dated_facts USING (customer_id, movie_id, date_key)
LEFT JOIN stored_movies USING (movie_id)
