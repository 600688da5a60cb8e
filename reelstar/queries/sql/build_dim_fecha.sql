SELECT DISTINCT date_key, full_date, year(full_date)::SMALLINT AS year, quarter(full_date)::TINYINT AS quarter,
       month(full_date)::TINYINT AS month, day(full_date)::TINYINT AS day,
       weekofyear(full_date)::TINYINT AS week_of_year
FROM dated_staging
WHERE full_date IS NOT NULL
