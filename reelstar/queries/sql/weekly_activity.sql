WITH weeks AS (
    SELECT date_trunc('week', full_date)::DATE AS week_start, isoyear(full_date)::SMALLINT AS iso_year,
           weekofyear(full_date)::TINYINT AS week_of_year, count(*) AS total_ratings,
           (20000 * sum(rating_value) + count(*)) // (2 * count(*)) / 10000 AS avg_rating,
           count(DISTINCT customer_id) AS usuarios_activos
    FROM dated_facts
    GROUP BY ALL
)
SELECT weeks.*, weeks.total_ratings - coalesce(earlier.total_ratings, 0) AS ratings_change
FROM weeks LEFT JOIN weeks earlier ON earlier.week_start = weeks.week_start - 7
