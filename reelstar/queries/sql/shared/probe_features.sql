-- The votes of probe pairs, with the means of all other votes.
WITH probes AS (
    SELECT movie_id, customer_id FROM block_lines WHERE source = 'probe' AND len(fields) = 1 AND NOT is_header
), training AS (
    SELECT * FROM votes ANTI JOIN probes USING (movie_id, customer_id)
)
SELECT rating,
       (SELECT avg(rating) FROM training) AS global_mean,
       (SELECT avg(rating) FROM training WHERE movie_id = held.movie_id) AS movie_mean,
       (SELECT avg(rating) FROM training WHERE customer_id = held.customer_id) AS customer_mean
FROM votes held SEMI JOIN probes USING (movie_id, customer_id)
