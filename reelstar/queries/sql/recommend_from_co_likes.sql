WITH neighbours AS (
    SELECT * FROM co_likes
    WHERE support >= 2
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY support DESC, other_movie_id) <= 10
), candidates AS (
    SELECT customer_id, other_movie_id AS movie_id, sum(support)::BIGINT AS score
    FROM votes JOIN neighbours USING (movie_id)
    WHERE rating >= 4
    GROUP BY customer_id, other_movie_id
)
SELECT customer_id, (row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, movie_id))::INT AS place,
       movie_id, score
FROM candidates ANTI JOIN votes USING (customer_id, movie_id)
QUALIFY place <= 5
