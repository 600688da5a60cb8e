WITH caps AS (
    SELECT unnest([NULL, 1000000, 2000])::BIGINT AS row_cap
), taken AS (
    SELECT * FROM caps JOIN rating_records ON seq <= coalesce(row_cap, seq)
), faults AS (
    SELECT count(*) FILTER (is_record) OVER (ORDER BY file_no, line_no) AS records_above, reason FROM classified_lines
), terms AS (
    SELECT row_cap, 'staging' AS output_name, customer_id::HUGEINT AS term FROM taken
    UNION ALL SELECT row_cap, 'malformed', 0 FROM caps, faults
              WHERE reason IS NOT NULL AND (row_cap IS NULL OR records_above < row_cap)
    UNION ALL SELECT row_cap, 'dim_pelicula', movie_id FROM cut_titles, caps
    UNION ALL SELECT DISTINCT row_cap, 'dim_usuario', customer_id FROM taken
    UNION ALL SELECT DISTINCT row_cap, 'dim_fecha', date_key FROM taken
    UNION ALL SELECT row_cap, 'fact_rating', customer_id::HUGEINT + movie_id + date_key + rating FROM taken
    UNION ALL SELECT row_cap, unnest(['staging', 'malformed', 'dim_pelicula', 'dim_usuario', 'dim_fecha', 'fact_rating']),
                     NULL FROM caps
)
SELECT row_cap, output_name, count(term) AS row_count, coalesce(sum(term), 0)::DECIMAL(38, 0) AS check_sum
FROM terms
GROUP BY ALL
