SELECT movie_id, count(*) AS customers, count(*) FILTER (rating = 1) AS stars_1,
       count(*) FILTER (rating = 2) AS stars_2, count(*) FILTER (rating = 3) AS stars_3,
       count(*) FILTER (rating = 4) AS stars_4, count(*) FILTER (rating = 5) AS stars_5,
       median(rating) AS median_rating, stddev_pop(rating) AS stddev_rating
FROM votes
GROUP BY ALL
