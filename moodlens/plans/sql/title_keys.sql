-- Linkage key and both year readings of every corpus A title.
SELECT CASE WHEN regexp_full_match(regexp_replace(movieId, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
            THEN TRY_CAST(regexp_replace(movieId, '^\s+|\s+$', '', 'g') AS INTEGER) END AS movie_id,
       title,
       regexp_replace(regexp_replace(lower(regexp_replace(title, '\s*\(\d{4}\)\s*$', '')), '^\s*(the|a|an)\s', ''), '[^a-z0-9]', '', 'g') AS title_key,
       TRY_CAST(NULLIF(regexp_extract(title, '(?s).*\((\d{4})\)', 1), '') AS INTEGER) AS last_year,
       TRY_CAST(NULLIF(regexp_extract(title, '\((\d{4})\)\s*$', 1), '') AS INTEGER) AS trailing_year
FROM movie_list_a
