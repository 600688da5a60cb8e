SELECT row_number() OVER (ORDER BY line_no) AS row_no, movie_id, year_of_release, title
FROM cut_titles
WHERE movie_id IS NOT NULL
