SELECT staged.delivered_on, count(*) AS row_count, count(*) - count(valid.seq) AS invalid_rows,
       count(valid.seq) - count(fact.seq) AS repeated_rows, count(fact.seq) AS fact_rows,
       count(*) FILTER (fact.delivered_on - fact.full_date > 7) AS late_facts,
       count(fact.seq) - count(movie.movie_id) AS orphan_facts
FROM staged_ratings staged
LEFT JOIN valid_rows valid ON valid.seq = staged.seq
LEFT JOIN staged_facts fact ON fact.seq = staged.seq
LEFT JOIN stored_movies movie ON movie.movie_id = fact.movie_id
GROUP BY ALL
