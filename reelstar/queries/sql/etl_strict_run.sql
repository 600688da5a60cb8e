WITH lines AS (
    SELECT 'ratings' AS source, file_no, line_no, reason IS NOT NULL AS is_bad, is_record FROM classified_lines
    UNION ALL SELECT 'titles', 0, line_no, movie_id IS NULL, movie_id IS NOT NULL FROM cut_titles
    UNION ALL SELECT 'titles', 0, NULL, false, false
), files AS (
    SELECT source, file_no, first_bad_line,
           count(*) FILTER (is_record AND (line_no < first_bad_line) IS NOT FALSE) AS good_before
    FROM (SELECT *, min(line_no) FILTER (is_bad) OVER (PARTITION BY source, file_no) AS first_bad_line FROM lines)
    GROUP BY ALL
)
SELECT *, first_bad_line IS NOT NULL AND count(first_bad_line) OVER (ORDER BY source, file_no) = 1 AS stops_run
FROM files
