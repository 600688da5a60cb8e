SELECT file_no, header_line_no AS line_no, movie_id, count(*) FILTER (is_record) AS record_count,
       count(reason) AS malformed_count,
       row_number() OVER (PARTITION BY movie_id ORDER BY file_no, header_line_no) AS block_no,
       count(*) OVER (PARTITION BY movie_id) AS movie_blocks
FROM classified_lines
WHERE movie_id IS NOT NULL
GROUP BY file_no, header_line_no, movie_id
