SELECT 'global_mean' AS predictor, count(*) AS pairs, 0::BIGINT AS fallbacks,
       sqrt(avg((rating - global_mean) ** 2)) AS rmse
FROM probe_features
UNION ALL
SELECT 'movie_mean', count(*), count(*) - count(movie_mean),
       sqrt(avg((rating - coalesce(movie_mean, global_mean)) ** 2))
FROM probe_features
UNION ALL
SELECT 'customer_mean', count(*), count(*) - count(customer_mean),
       sqrt(avg((rating - coalesce(customer_mean, global_mean)) ** 2))
FROM probe_features
