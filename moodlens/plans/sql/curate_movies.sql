-- Typed corpus A movies with the pipe-split genre list.
SELECT CASE WHEN regexp_full_match(regexp_replace(movieId, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
            THEN TRY_CAST(regexp_replace(movieId, '^\s+|\s+$', '', 'g') AS INTEGER) END AS movie_id,
       title, genres,
       CASE WHEN genres IS NOT NULL THEN string_split(genres, '|') END AS genre_list
FROM movie_list_a
