WITH terms AS (
    SELECT 'dim_pelicula' AS table_name, strlen(title) AS term FROM stored_movies
    UNION ALL SELECT DISTINCT 'dim_usuario', customer_id FROM stored_ratings
    UNION ALL SELECT DISTINCT 'dim_fecha', date_key FROM dated_facts
    UNION ALL SELECT 'fact_rating', rating_value FROM stored_ratings
    UNION ALL SELECT unnest(['dim_pelicula', 'dim_usuario', 'dim_fecha', 'fact_rating']), NULL
)
SELECT table_name, count(term) AS row_count, coalesce(sum(term), 0)::DECIMAL(38, 0) AS check_sum
FROM terms
GROUP BY ALL
