WITH members AS (SELECT table_name, numbers[1] AS id FROM export_lines WHERE reason IS NULL)
SELECT * FROM (
    SELECT *,
           customer_id NOT IN (SELECT id FROM members WHERE table_name = 'dim_usuario') AS missing_customer,
           movie_id NOT IN (SELECT id FROM members WHERE table_name = 'dim_pelicula') AS missing_movie,
           date_key NOT IN (SELECT id FROM members WHERE table_name = 'dim_fecha') AS missing_date
    FROM loaded_facts
)
WHERE missing_customer OR missing_movie OR missing_date
