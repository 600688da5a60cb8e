SELECT window_start, (row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, movie_id))::INT AS place,
       movie_id, count(*) AS total_ratings
FROM (SELECT movie_id, date_trunc('week', full_date)::DATE - unnest([0, 7, 14, 21]) AS window_start FROM valid_rows)
GROUP BY window_start, movie_id
QUALIFY place <= 5
