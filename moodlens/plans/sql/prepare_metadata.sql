-- Movie rows of the catalogue projected for scoring.
WITH cat AS (
  SELECT show_id, title, description, listed_in AS categories, CASE WHEN regexp_full_match(regexp_replace(release_year, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(release_year, '^\s+|\s+$', '', 'g') AS INTEGER) END AS release_year
  FROM title_catalog WHERE lower(type) = 'movie' AND title IS NOT NULL
)
SELECT * FROM cat
