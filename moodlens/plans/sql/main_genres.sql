-- Main genre of every catalogue movie.
WITH cat AS (
  SELECT show_id, title, description, listed_in AS categories, CASE WHEN regexp_full_match(regexp_replace(release_year, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(release_year, '^\s+|\s+$', '', 'g') AS INTEGER) END AS release_year
  FROM title_catalog WHERE lower(type) = 'movie' AND title IS NOT NULL
)
SELECT show_id, categories, CASE WHEN categories IS NULL OR categories = '' THEN 'General' ELSE CASE WHEN contains(trim(split_part(lower(categories), ',', 1)), 'drama') THEN 'Drama' WHEN contains(trim(split_part(lower(categories), ',', 1)), 'comedy') THEN 'Comedy' WHEN contains(trim(split_part(lower(categories), ',', 1)), 'romance') THEN 'Romance' WHEN contains(trim(split_part(lower(categories), ',', 1)), 'action') THEN 'Action' WHEN contains(trim(split_part(lower(categories), ',', 1)), 'thriller') OR contains(trim(split_part(lower(categories), ',', 1)), 'crime') THEN 'Thriller' WHEN contains(trim(split_part(lower(categories), ',', 1)), 'document') THEN 'Documentary' WHEN contains(trim(split_part(lower(categories), ',', 1)), 'animation') OR contains(trim(split_part(lower(categories), ',', 1)), 'anime') THEN 'Animation' WHEN contains(trim(split_part(lower(categories), ',', 1)), 'family') OR contains(trim(split_part(lower(categories), ',', 1)), 'children') THEN 'Family' WHEN contains(trim(split_part(lower(categories), ',', 1)), 'horror') THEN 'Horror' WHEN contains(trim(split_part(lower(categories), ',', 1)), 'scifi') OR contains(trim(split_part(lower(categories), ',', 1)), 'sci-fi') OR contains(trim(split_part(lower(categories), ',', 1)), 'science') OR contains(trim(split_part(lower(categories), ',', 1)), 'fantasy') THEN 'SciFiFantasy' ELSE 'General' END END AS genre FROM cat
