WITH terms AS (
    SELECT 'staging' AS output_name, customer_id::HUGEINT AS term FROM rating_records
    UNION ALL SELECT 'dim_pelicula', movie_id FROM cut_titles
    UNION ALL SELECT DISTINCT 'dim_usuario', customer_id FROM rating_records
    UNION ALL SELECT DISTINCT 'dim_fecha', date_key FROM rating_records
    UNION ALL SELECT 'fact_rating', customer_id::HUGEINT + movie_id + date_key + rating FROM rating_records
    UNION ALL SELECT unnest(['staging', 'dim_pelicula', 'dim_usuario', 'dim_fecha', 'fact_rating']), NULL
)
SELECT output_name, count(term) AS row_count, coalesce(sum(term), 0)::DECIMAL(38, 0) AS check_sum
FROM terms
GROUP BY ALL
