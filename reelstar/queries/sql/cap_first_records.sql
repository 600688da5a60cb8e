SELECT row_cap::BIGINT AS row_cap, seq, movie_id, customer_id, rating, rating_date
FROM rating_records JOIN (VALUES (1000000), (2000)) caps(row_cap) ON seq <= row_cap
