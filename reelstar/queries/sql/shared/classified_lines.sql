-- The lines of the rating files, with the reason why each malformed one cannot be used.
SELECT *, fields[3] AS rating_date,
       CASE WHEN body = '' THEN NULL
            WHEN is_header AND movie_id IS NULL THEN 'bad_header'
            WHEN is_header THEN NULL
            WHEN header_line_no IS NOT NULL AND movie_id IS NULL THEN 'in_bad_block'
            WHEN len(fields) <> 3 THEN 'field_count'
            WHEN customer_id IS NULL THEN 'bad_customer'
            WHEN rating IS NULL THEN 'bad_rating'
       END AS reason,
       body <> '' AND NOT is_header AND reason IS NULL AS is_record
FROM block_lines
WHERE source = 'ratings'
