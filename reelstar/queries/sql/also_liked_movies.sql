WITH fans AS (
    SELECT movie_id, count(*) AS n, (SELECT count(DISTINCT customer_id) FROM votes WHERE rating >= 4) AS everybody
    FROM votes WHERE rating >= 4 GROUP BY movie_id
)
SELECT pair.*, support / a.n AS confidence, support * a.everybody / (a.n * b.n) AS lift
FROM co_likes pair JOIN fans a ON a.movie_id = pair.movie_id JOIN fans b ON b.movie_id = other_movie_id
WHERE support >= 5 AND support * a.everybody > a.n * b.n
