-- The title lines with at least two commas. A null movie_id marks a malformed line.
WITH decoded AS (
    SELECT line_no, blanks, hex(line_bytes) AS digits,
           trim(array_to_string([chr(('0x' || pair)::INT) FOR pair IN regexp_extract_all(digits, '..')], ''), blanks)
               AS body,
           string_split(body, ',') AS fields
    FROM title_lines JOIN white_space ON true
)
SELECT line_no, trim(fields[1], blanks) AS id_text,
       IF(regexp_full_match(id_text, '[+-]?[0-9]+'), try_cast(id_text AS BIGINT), NULL) AS movie_id,
       IF(regexp_full_match(fields[2], '[0-9]{1,9}'), try_cast(fields[2] AS INT), 1800) AS year_of_release,
       trim(array_to_string(fields[3:], ','), blanks) AS title
FROM decoded
WHERE len(fields) >= 3
