-- Every tag with its author's latest rating of the movie up to that second, the highest of several.
WITH tags AS (SELECT *, row_number() OVER () AS n FROM (
  SELECT CASE WHEN regexp_full_match(regexp_replace(userId, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
              THEN TRY_CAST(regexp_replace(userId, '^\s+|\s+$', '', 'g') AS INTEGER) END AS user_id,
         CASE WHEN regexp_full_match(regexp_replace(movieId, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
              THEN TRY_CAST(regexp_replace(movieId, '^\s+|\s+$', '', 'g') AS INTEGER) END AS movie_id,
         tag,
         TRY_CAST(NULLIF(regexp_replace("timestamp", '[^0-9]', '', 'g'), '') AS BIGINT) AS epoch_s
  FROM tag_log_a
)),
ratings AS (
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
),
latest AS (
  SELECT n, max({'s': r.epoch_s, 'r': r.rating}) AS best
  FROM tags t JOIN ratings r ON t.user_id = r.user_id AND t.movie_id = r.movie_id AND r.epoch_s <= t.epoch_s AND r.rating IS NOT NULL
  GROUP BY n
)
SELECT user_id, movie_id, tag, epoch_s, best.r AS rating, best.s AS rated_s FROM tags LEFT JOIN latest USING (n)
