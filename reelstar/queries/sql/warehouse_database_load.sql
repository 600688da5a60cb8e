WITH phases AS (
    SELECT unnest([1, 2, 3]) AS phase
), terms AS (
    SELECT 1 AS phase, 'dim_pelicula' AS table_name, movie_id::HUGEINT AS term FROM stored_movies
    UNION ALL SELECT 1, 'fact_rating', customer_id::HUGEINT + movie_id + date_key + rating_value FROM stored_ratings
    UNION ALL SELECT phase, table_name, IF(table_name = 'fact_rating', list_sum(numbers), numbers[1])
              FROM export_lines, phases WHERE reason IS NULL AND phase > 1
    UNION ALL SELECT phase, unnest(['dim_pelicula', 'dim_usuario', 'dim_fecha', 'fact_rating']), NULL FROM phases
)
SELECT phase, table_name, count(term) AS row_count, coalesce(sum(term), 0)::DECIMAL(38, 0) AS check_sum
FROM terms
GROUP BY ALL
