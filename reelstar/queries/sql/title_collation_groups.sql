SELECT movie_id, title, min(movie_id) OVER alike AS group_id, count(*) OVER alike AS group_size,
       count(DISTINCT title) OVER alike AS spellings
FROM (
    -- An ICU sort key holds the primary weights up to its first byte 01.
    SELECT *, regexp_extract(icu_sort_key(rtrim(title, ' '), 'en'), '^((?:..)*?)01', 1) AS primary_weights
    FROM stored_movies
)
WINDOW alike AS (PARTITION BY primary_weights)
QUALIFY group_size > 1
