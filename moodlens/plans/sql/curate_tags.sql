-- Typed corpus A tags; the epoch keeps only the digits of the raw text.
SELECT CASE WHEN regexp_full_match(regexp_replace(userId, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
            THEN TRY_CAST(regexp_replace(userId, '^\s+|\s+$', '', 'g') AS INTEGER) END AS user_id,
       CASE WHEN regexp_full_match(regexp_replace(movieId, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
            THEN TRY_CAST(regexp_replace(movieId, '^\s+|\s+$', '', 'g') AS INTEGER) END AS movie_id,
       tag,
       TRY_CAST(NULLIF(regexp_replace("timestamp", '[^0-9]', '', 'g'), '') AS BIGINT) AS epoch_s
FROM tag_log_a
