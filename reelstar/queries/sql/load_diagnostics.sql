WITH totals AS (
    SELECT table_name, count(line_no) - count(reason) AS rows_accepted, count(reason) AS rows_rejected
    FROM (SELECT unnest(['dim_pelicula', 'dim_usuario', 'dim_fecha', 'fact_rating']) AS table_name)
    LEFT JOIN export_lines USING (table_name)
    GROUP BY ALL
), warnings AS (
    SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY file_no, line_no) AS warning_no
    FROM export_lines
    WHERE reason IS NOT NULL
    QUALIFY warning_no <= 100
)
SELECT table_name, coalesce(warning_no, 0)::INT AS warning_no, file_no, line_no, reason, rows_accepted,
       rows_rejected
FROM totals LEFT JOIN warnings USING (table_name)
