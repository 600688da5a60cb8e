SELECT movie_id, count(*) - count(held.rating_value) AS only_staged, count(*) - count(rating) AS only_stored,
       count(*) FILTER (held.rating_value = rating) AS same_rating,
       count(*) FILTER (held.rating_value <> rating) AS other_rating
FROM staged_facts FULL JOIN stored_ratings held USING (customer_id, movie_id, date_key)
GROUP BY ALL
