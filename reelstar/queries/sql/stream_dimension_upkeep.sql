SELECT 'dim_usuario' AS table_name, customer_id AS member_key, min(delivered_on) AS first_delivered_on
FROM staged_ratings WHERE customer_id IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'dim_fecha', date_key, min(delivered_on) FROM dated_staging WHERE date_key IS NOT NULL GROUP BY ALL
