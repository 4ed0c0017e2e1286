-- Typed corpus A ratings: one row per raw row, unreadable values as NULL.
WITH t AS (
  SELECT regexp_replace(userId, '^\s+|\s+$', '', 'g') AS u,
         regexp_replace(movieId, '^\s+|\s+$', '', 'g') AS m,
         regexp_replace(rating, '^\s+|\s+$', '', 'g') AS r,
         regexp_replace("timestamp", '^\s+|\s+$', '', 'g') AS ts
  FROM rating_log_a
)
SELECT CASE WHEN regexp_full_match(u, '[+-]?[0-9]+') THEN TRY_CAST(u AS INTEGER) END AS user_id,
       CASE WHEN regexp_full_match(m, '[+-]?[0-9]+') THEN TRY_CAST(m AS INTEGER) END AS movie_id,
       CASE WHEN regexp_full_match(r, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(r AS DOUBLE) END AS rating,
       CASE WHEN regexp_full_match(ts, '[+-]?[0-9]+') THEN TRY_CAST(ts AS BIGINT) END AS epoch_s
FROM t
