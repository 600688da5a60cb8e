SELECT movie_id, title, year_of_release::SMALLINT AS year_of_release
FROM cut_titles
WHERE movie_id IS NOT NULL AND length(title) <= 255 AND year_of_release <= 32767
QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY line_no) = 1
