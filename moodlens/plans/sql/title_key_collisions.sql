-- Non-empty corpus A keys held by two or more movies.
WITH ma AS (
  SELECT CASE WHEN regexp_full_match(regexp_replace(movieId, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(movieId, '^\s+|\s+$', '', 'g') AS INTEGER) END AS movie_id, title, genres FROM movie_list_a
)
SELECT title_key, count(*) AS movies, count(DISTINCT trailing_year) AS years
FROM (SELECT regexp_replace(regexp_replace(lower(regexp_replace(title, '\s*\(\d{4}\)\s*$', '')), '^\s*(the|a|an)\s', ''), '[^a-z0-9]', '', 'g') AS title_key, TRY_CAST(NULLIF(regexp_extract(title, '\((\d{4})\)\s*$', 1), '') AS INTEGER) AS trailing_year FROM ma)
WHERE title_key IS NOT NULL AND title_key <> ''
GROUP BY title_key HAVING count(*) >= 2
