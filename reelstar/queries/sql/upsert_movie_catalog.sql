SELECT movie_id, incoming.title, incoming.year_of_release,
       CASE WHEN held.movie_id IS NULL THEN 'inserted'
            WHEN held.title <> incoming.title OR held.year_of_release IS DISTINCT FROM incoming.year_of_release
            THEN 'updated'
            ELSE 'unchanged'
       END AS outcome
FROM usable_titles incoming LEFT JOIN stored_movies held USING (movie_id)
UNION ALL
SELECT movie_id, title, year_of_release, 'untouched' FROM stored_movies ANTI JOIN usable_titles USING (movie_id)
