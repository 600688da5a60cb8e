SELECT table_name, numbers[1] AS member_key FROM export_lines WHERE reason IS NULL AND table_name <> 'fact_rating'
EXCEPT SELECT 'dim_usuario', customer_id FROM loaded_facts
EXCEPT SELECT 'dim_pelicula', movie_id FROM loaded_facts
EXCEPT SELECT 'dim_fecha', date_key FROM loaded_facts
