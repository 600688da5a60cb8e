WITH entries AS (
    SELECT source, movie_id, customer_id, vote.rating IS NOT NULL AS rated
    FROM block_lines LEFT JOIN votes vote USING (movie_id, customer_id)
    WHERE movie_id IS NOT NULL AND customer_id IS NOT NULL AND NOT is_header
      AND (source, len(fields)) IN (('probe', 1), ('qualifying', 2))
), items AS (
    SELECT 'valid_row' AS check_name, seq IN (SELECT seq FROM valid_rows) AS passed FROM staged_ratings
    UNION ALL SELECT 'rating_period', full_date BETWEEN DATE '1998-10-01' AND DATE '2005-12-31' FROM valid_rows
    UNION ALL SELECT 'movie_listed', movie_id IN (SELECT movie_id FROM stored_movies)
              FROM (SELECT DISTINCT movie_id FROM valid_rows)
    UNION ALL SELECT 'release_year', (year_of_release BETWEEN 1890 AND 2005) IS TRUE FROM stored_movies
    UNION ALL SELECT 'movie_sequence', movie_id = 1 OR movie_id::HUGEINT - 1 IN (SELECT movie_id FROM stored_movies)
              FROM stored_movies
    UNION ALL SELECT 'probe_rated', rated FROM entries WHERE source = 'probe'
    UNION ALL SELECT 'qualifying_withheld', NOT rated FROM entries WHERE source = 'qualifying'
    UNION ALL SELECT 'qualifying_known',
                     movie_id IN (SELECT movie_id FROM votes) AND customer_id IN (SELECT customer_id FROM votes)
              FROM entries WHERE source = 'qualifying'
    UNION ALL SELECT unnest(['valid_row', 'rating_period', 'movie_listed', 'release_year', 'movie_sequence',
                             'probe_rated', 'qualifying_known', 'qualifying_withheld']), NULL
)
SELECT check_name, count(passed) AS checked, count(*) FILTER (NOT passed) AS failed
FROM items
GROUP BY ALL
