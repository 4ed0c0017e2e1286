-- Per tag text, the ratings of its movies in the week before and the week after each use.
WITH tags AS (SELECT lower(trim(tag, ' ')) AS label, movie_id, epoch_s AS t, row_number() OVER () AS n FROM (
  SELECT CASE WHEN regexp_full_match(regexp_replace(userId, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
              THEN TRY_CAST(regexp_replace(userId, '^\s+|\s+$', '', 'g') AS INTEGER) END AS user_id,
         CASE WHEN regexp_full_match(regexp_replace(movieId, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
              THEN TRY_CAST(regexp_replace(movieId, '^\s+|\s+$', '', 'g') AS INTEGER) END AS movie_id,
         tag,
         TRY_CAST(NULLIF(regexp_replace("timestamp", '[^0-9]', '', 'g'), '') AS BIGINT) AS epoch_s
  FROM tag_log_a
) WHERE movie_id IS NOT NULL AND epoch_s IS NOT NULL AND trim(tag, ' ') <> ''),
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
)
SELECT label, count(DISTINCT n) AS uses, count(CASE WHEN epoch_s < t THEN 1 END) AS ratings_before,
       count(CASE WHEN epoch_s > t THEN 1 END) AS ratings_after, avg(CASE WHEN epoch_s > t THEN rating END) AS mean_after
FROM tags LEFT JOIN ratings r ON r.movie_id = tags.movie_id AND abs(CAST(epoch_s AS HUGEINT) - t) <= 604800
GROUP BY label
