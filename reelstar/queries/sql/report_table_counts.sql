SELECT 'Dimensión Película' AS tabla, count(*) AS registros FROM stored_movies
UNION ALL SELECT 'Dimensión Usuario', count(DISTINCT customer_id) FROM stored_ratings
UNION ALL SELECT 'Dimensión Fecha', count(DISTINCT date_key) FROM dated_facts
UNION ALL SELECT 'Tabla Hechos Rating', count(*) FROM stored_ratings
