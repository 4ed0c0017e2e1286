-- Raw rating rows with a field that does not type, and the first such field.
WITH t AS (
  SELECT userId, movieId, rating, "timestamp",
         regexp_replace(userId, '^\s+|\s+$', '', 'g') AS u,
         regexp_replace(movieId, '^\s+|\s+$', '', 'g') AS m,
         regexp_replace(rating, '^\s+|\s+$', '', 'g') AS r,
         regexp_replace("timestamp", '^\s+|\s+$', '', 'g') AS ts
  FROM rating_log_a
), typed AS (
  SELECT userId, movieId, rating, "timestamp",
         CASE WHEN regexp_full_match(u, '[+-]?[0-9]+') THEN TRY_CAST(u AS INTEGER) END AS user_id,
         CASE WHEN regexp_full_match(m, '[+-]?[0-9]+') THEN TRY_CAST(m AS INTEGER) END AS movie_id,
         CASE WHEN regexp_full_match(r, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(r AS DOUBLE) END AS rating_d,
         CASE WHEN regexp_full_match(ts, '[+-]?[0-9]+') THEN TRY_CAST(ts AS BIGINT) END AS epoch_s
  FROM t
)
SELECT userId, movieId, rating, "timestamp",
       CASE WHEN user_id IS NULL THEN 'user_id' WHEN movie_id IS NULL THEN 'movie_id'
            WHEN rating_d IS NULL THEN 'rating' ELSE 'epoch_s' END AS reason
FROM typed
WHERE user_id IS NULL OR movie_id IS NULL OR rating_d IS NULL OR epoch_s IS NULL
