-- Scoring metadata synthesised from the corpus A catalogue.
WITH ma AS (
  SELECT CASE WHEN regexp_full_match(regexp_replace(movieId, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(movieId, '^\s+|\s+$', '', 'g') AS INTEGER) END AS movie_id, title, genres FROM movie_list_a
),
fbm AS (
  SELECT movie_id, title, concat_ws(' ', 'A movie tagged as', categories, 'titled', title) AS description,
         categories, TRY_CAST(NULLIF(regexp_extract(title, '(?s).*\((\d{4})\)', 1), '') AS INTEGER) AS release_year
  FROM (SELECT movie_id, title,
               CASE WHEN genres IS NULL OR genres = '(no genres listed)' THEN 'General' ELSE genres END AS categories
        FROM ma)
)
SELECT * FROM fbm
