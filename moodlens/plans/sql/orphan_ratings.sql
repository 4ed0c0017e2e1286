-- Rated movie ids absent from the corpus A catalogue.
WITH r AS (
  SELECT CASE WHEN regexp_full_match(regexp_replace(userId, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
              THEN TRY_CAST(regexp_replace(userId, '^\s+|\s+$', '', 'g') AS INTEGER) END AS user_id,
         CASE WHEN regexp_full_match(regexp_replace(movieId, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
              THEN TRY_CAST(regexp_replace(movieId, '^\s+|\s+$', '', 'g') AS INTEGER) END AS movie_id
  FROM rating_log_a
), m AS (
  SELECT CASE WHEN regexp_full_match(regexp_replace(movieId, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
              THEN TRY_CAST(regexp_replace(movieId, '^\s+|\s+$', '', 'g') AS INTEGER) END AS movie_id
  FROM movie_list_a
)
SELECT movie_id, count(*) AS ratings, count(DISTINCT user_id) AS users
FROM r
WHERE movie_id IS NOT NULL AND movie_id NOT IN (SELECT movie_id FROM m WHERE movie_id IS NOT NULL)
GROUP BY movie_id
