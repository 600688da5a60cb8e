SELECT a.movie_id, b.movie_id AS other_movie_id, count(*) AS support
FROM votes a JOIN votes b ON a.customer_id = b.customer_id AND a.movie_id <> b.movie_id
WHERE a.rating >= 4 AND b.rating >= 4
GROUP BY ALL
