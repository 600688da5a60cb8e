SELECT line_count, line_count - cut AS short, cut - entries AS malformed, entries - fitting AS oversized,
       fitting - loaded AS duplicates, loaded, loaded_without_year
FROM (
    SELECT (SELECT count(*) FROM title_lines) AS line_count, count(*) AS cut, count(movie_id) AS entries,
           count(movie_id) FILTER (length(title) <= 255 AND year_of_release <= 32767) AS fitting,
           (SELECT count(*) FROM usable_titles) AS loaded,
           (SELECT count(*) FROM usable_titles WHERE year_of_release = 1800) AS loaded_without_year
    FROM cut_titles
)
