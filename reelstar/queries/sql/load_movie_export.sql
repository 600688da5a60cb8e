SELECT numbers[1] AS movie_id, texts[3] AS title, numbers[2]::SMALLINT AS year_of_release
FROM export_lines
WHERE table_name = 'dim_pelicula' AND reason IS NULL
