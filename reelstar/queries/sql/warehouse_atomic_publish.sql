WITH counts AS (
    SELECT [1, 2, 3] AS phases, 'dim_pelicula' AS table_name, count(*) AS row_count FROM stored_movies
    UNION ALL SELECT [1, 2], 'dim_usuario', count(DISTINCT customer_id) FROM stored_ratings
    UNION ALL SELECT [1, 2], 'dim_fecha', count(DISTINCT date_key) FROM dated_facts
    UNION ALL SELECT [1, 2], 'fact_rating', count(*) FROM stored_ratings
    UNION ALL SELECT [3], 'dim_usuario', count(DISTINCT customer_id) FROM staged_ratings
    UNION ALL SELECT [3], 'dim_fecha', count(DISTINCT date_key) FROM dated_staging
    UNION ALL SELECT [3], 'fact_rating', count(*) FROM staged_facts
)
SELECT unnest(phases) AS phase, table_name, row_count FROM counts
