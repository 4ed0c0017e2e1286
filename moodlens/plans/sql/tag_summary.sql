-- Per corpus A movie: tag rows, distinct taggers and the most used tag.
WITH t AS (
  SELECT CASE WHEN regexp_full_match(regexp_replace(movieId, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(movieId, '^\s+|\s+$', '', 'g') AS INTEGER) END AS movie_id, CASE WHEN regexp_full_match(regexp_replace(userId, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(userId, '^\s+|\s+$', '', 'g') AS INTEGER) END AS user_id,
         lower(regexp_replace(tag, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g')) AS t
  FROM tag_log_a
), r AS (
  SELECT * FROM t WHERE movie_id IS NOT NULL AND t IS NOT NULL AND t <> ''
), c AS (
  SELECT movie_id, t, count(*) AS n FROM r GROUP BY ALL
)
SELECT m.movie_id, m.tags, u.taggers, b.t AS top_tag, b.n AS top_tag_rows
FROM (SELECT movie_id, sum(n) AS tags FROM c GROUP BY movie_id) m
JOIN (SELECT movie_id, count(DISTINCT user_id) AS taggers FROM r GROUP BY movie_id) u ON m.movie_id = u.movie_id
JOIN (SELECT movie_id, t, n FROM (SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY n DESC, t ASC) AS rn FROM c) WHERE rn = 1) b
  ON m.movie_id = b.movie_id
