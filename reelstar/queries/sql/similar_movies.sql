SELECT movie_id,
       (row_number() OVER (
           PARTITION BY movie_id ORDER BY round(correlation, 9) DESC, common_customers DESC, similar_movie_id
       ))::INT AS place,
       similar_movie_id, common_customers, correlation
FROM (
    SELECT a.movie_id, b.movie_id AS similar_movie_id, count(*) AS common_customers,
           corr(a.rating, b.rating) AS correlation
    FROM votes a JOIN votes b ON a.customer_id = b.customer_id AND a.movie_id <> b.movie_id
    GROUP BY ALL
    HAVING count(*) >= 10 AND min(a.rating) < max(a.rating) AND min(b.rating) < max(b.rating)
)
WHERE round(correlation, 9) > 0
QUALIFY place <= 10
