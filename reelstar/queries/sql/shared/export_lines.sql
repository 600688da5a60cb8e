-- The data lines of the four CSV exports, with their values and the reason why a load rejects them.
WITH every_line AS (
    SELECT 'dim_pelicula' AS table_name, * FROM movie_csv
    UNION ALL SELECT 'dim_usuario', * FROM user_csv
    UNION ALL SELECT 'dim_fecha', * FROM date_csv
    UNION ALL SELECT 'fact_rating', * FROM fact_csv
), data_lines AS (
    SELECT table_name, file_no, line_no, regexp_replace(line_text, '\r$', '') AS body,
           regexp_extract_all(body || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS quoted_fields
    FROM every_line
    QUALIFY line_no > min(line_no) OVER (PARTITION BY table_name, file_no)
), parsed AS (
    SELECT *,
           CASE WHEN table_name <> 'dim_pelicula' THEN [nullif(field, '') FOR field IN string_split(body, ',')]
                WHEN array_to_string(quoted_fields, ',') = body
                THEN [IF(field LIKE '"%', replace(field[2:-2], '""', '"'), nullif(field, ''))
                      FOR field IN quoted_fields]
           END AS texts
    FROM data_lines
), numbered AS (
    SELECT *, [IF(regexp_full_match(field, '[+-]?[0-9]+(\.0)?'), try_cast(split_part(field, '.', 1) AS BIGINT), NULL)
               FOR field IN texts] AS numbers
    FROM parsed
), checked AS (
    SELECT *, numbers[1] IS NOT NULL AND CASE table_name
               WHEN 'dim_pelicula' THEN len(texts) = 3 AND length(texts[3]) <= 255
                   AND (texts[2] IS NULL OR numbers[2] BETWEEN -32768 AND 32767)
               WHEN 'dim_usuario' THEN len(texts) = 1
               WHEN 'dim_fecha' THEN len(texts) = 7 AND try_cast(numbers[1] AS INT) IS NOT NULL
                   AND regexp_full_match(texts[2], '[1-9]\d{3}-\d\d-\d\d') AND try_cast(texts[2] AS DATE) IS NOT NULL
                   AND numbers[3] BETWEEN -32768 AND 32767
                   AND len([part FOR part IN numbers[4:] IF part BETWEEN -128 AND 127]) = 4
               ELSE len(texts) = 4 AND numbers[2] IS NOT NULL AND try_cast(numbers[3] AS INT) IS NOT NULL
                   AND numbers[4] BETWEEN -128 AND 127
           END AS conforms,
           CASE WHEN conforms IS NOT TRUE THEN 'schema'
                WHEN table_name = 'fact_rating' AND numbers[4] NOT BETWEEN 1 AND 5 THEN 'range'
           END AS fault,
           IF(table_name = 'fact_rating', numbers[1:3], numbers[1:1]) AS primary_key
    FROM numbered
)
SELECT table_name, file_no, line_no, texts, numbers,
       coalesce(fault, IF(row_number() OVER same_key > 1, 'duplicate', NULL)) AS reason
FROM checked
WINDOW same_key AS (PARTITION BY table_name, fault, primary_key ORDER BY file_no, line_no)
