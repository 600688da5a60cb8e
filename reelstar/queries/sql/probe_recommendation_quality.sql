WITH probes AS (
    SELECT movie_id, customer_id FROM block_lines WHERE source = 'probe' AND len(fields) = 1 AND NOT is_header
), training AS (
    SELECT * FROM votes ANTI JOIN probes USING (movie_id, customer_id)
), wanted AS (
    SELECT customer_id, movie_id FROM votes SEMI JOIN probes USING (movie_id, customer_id) WHERE rating >= 4
), judged AS (
    SELECT customer_id, count(*) AS held_likes FROM wanted GROUP BY ALL
), likes AS (
    SELECT customer_id, movie_id FROM training WHERE rating >= 4
), neighbours AS (
    SELECT a.movie_id, b.movie_id AS other_id, count(*) AS weight
    FROM likes a JOIN likes b ON a.customer_id = b.customer_id AND a.movie_id <> b.movie_id
    GROUP BY 1, 2
    HAVING weight >= 2
    QUALIFY row_number() OVER (PARTITION BY a.movie_id ORDER BY weight DESC, other_id) <= 10
), scored AS (
    SELECT 'co_likes' AS recommender, customer_id, other_id AS movie_id, sum(weight) AS score
    FROM likes JOIN neighbours USING (movie_id) GROUP BY ALL
    UNION ALL
    SELECT 'popular', customer_id, movie_id, fans FROM judged, (SELECT movie_id, count(*) AS fans FROM likes GROUP BY ALL)
), suggested AS (
    SELECT *, row_number() OVER (PARTITION BY recommender, customer_id ORDER BY score DESC, movie_id) AS place
    FROM scored ANTI JOIN training USING (customer_id, movie_id)
    QUALIFY place <= 5
), outcomes AS (
    SELECT recommender, customer_id, count(wanted.movie_id) AS found,
           min(place) FILTER (wanted.movie_id IS NOT NULL) AS first_hit
    FROM suggested LEFT JOIN wanted USING (customer_id, movie_id)
    GROUP BY ALL
)
SELECT recommender, count(customer_id) AS customers, count(found) AS served, coalesce(sum(found), 0)::BIGINT AS hits,
       avg(coalesce(found, 0) / held_likes) AS mean_recall,
       avg(coalesce(1 / first_hit, 0)) FILTER (customer_id IS NOT NULL) AS mean_reciprocal_rank
FROM (VALUES ('popular'), ('co_likes')) recommenders(recommender)
LEFT JOIN judged ON true
LEFT JOIN outcomes USING (recommender, customer_id)
GROUP BY ALL
