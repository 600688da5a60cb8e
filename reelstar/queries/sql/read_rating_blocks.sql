SELECT seq, file_no, movie_id, customer_id, rating, rating_date FROM rating_records
