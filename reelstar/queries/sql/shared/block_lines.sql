-- Every line of the three kinds of block file, stripped, with its fields and the header above it.
WITH every_line AS (
    SELECT 'ratings' AS source, * FROM rating_lines
    UNION ALL SELECT 'probe', * FROM probe_lines
    UNION ALL SELECT 'qualifying', * FROM qualifying_lines
), stripped AS (
    SELECT *, trim(line_text, blanks) AS body, ends_with(body, ':') AS is_header,
           string_split(body, ',') AS fields,
           [IF(regexp_full_match(trim(part, blanks), '[+-]?[0-9]+'), try_cast(trim(part, blanks) AS BIGINT), NULL)
            FOR part IN [left(body, -1), fields[1], fields[2]]] AS numbers
    FROM every_line JOIN white_space ON true
)
SELECT line.source, line.file_no, line.line_no, line.line_text, line.body, line.is_header, line.fields,
       line.numbers[2] AS customer_id, line.numbers[3] AS rating,
       header.line_no AS header_line_no, header.numbers[1] AS movie_id
FROM (
    SELECT *, max(line_no) FILTER (is_header) OVER (PARTITION BY source, file_no ORDER BY line_no) AS above
    FROM stripped
) line
LEFT JOIN stripped header
  ON header.source = line.source AND header.file_no = line.file_no AND header.line_no = line.above
