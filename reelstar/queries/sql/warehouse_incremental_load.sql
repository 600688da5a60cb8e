WITH offered AS (
    SELECT * FROM rating_records
    WHERE movie_id IS NOT NULL AND date_key IS NOT NULL AND rating BETWEEN 1 AND 5
    QUALIFY row_number() OVER (PARTITION BY customer_id, movie_id, date_key ORDER BY seq) = 1
), terms AS (
    SELECT 'dim_pelicula' AS table_name, held.movie_id IS NOT NULL AS was_stored,
           movie_id::HUGEINT + coalesce(incoming.year_of_release, held.year_of_release, 0)
               + length(coalesce(incoming.title, held.title)) AS term
    FROM stored_movies held FULL JOIN usable_titles incoming USING (movie_id)
    UNION ALL SELECT DISTINCT 'dim_usuario', true, customer_id FROM stored_ratings
    UNION ALL SELECT DISTINCT 'dim_usuario', false, customer_id
              FROM rating_records ANTI JOIN stored_ratings USING (customer_id)
    UNION ALL SELECT DISTINCT 'dim_fecha', true, date_key FROM dated_facts
    UNION ALL SELECT DISTINCT 'dim_fecha', false, date_key FROM rating_records ANTI JOIN dated_facts USING (date_key)
    UNION ALL SELECT 'fact_rating', true, customer_id::HUGEINT + movie_id + date_key + rating_value FROM stored_ratings
    UNION ALL SELECT 'fact_rating', false, customer_id::HUGEINT + movie_id + date_key + rating
              FROM offered ANTI JOIN stored_ratings USING (customer_id, movie_id, date_key)
    UNION ALL SELECT unnest(['dim_pelicula', 'dim_usuario', 'dim_fecha', 'fact_rating']), false, NULL
)
SELECT table_name, count(*) FILTER (was_stored) AS rows_before, count(term) AS rows_after,
       coalesce(sum(term), 0)::DECIMAL(38, 0) AS check_sum
FROM terms
GROUP BY ALL
