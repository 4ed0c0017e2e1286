-- Corpus B titles with two or more crosswalk rows.
WITH tbd AS (
  SELECT line_no,
         array_to_string(list_transform(range(0, octet_length(line)),
           lambda i: chr(('0x' || substr(hex(line), 2 * i + 1, 2))::INTEGER)), '') AS text
  FROM title_lines_b
),
tbp AS (
  SELECT line_no, text,
         length(text) - length(replace(text, ',', '')) AS commas,
         split_part(text, ',', 1) AS p0, split_part(text, ',', 2) AS p1,
         regexp_extract(text, '(?s)^[^,]*,[^,]*,(.*)$', 1) AS p2
  FROM tbd
),
tb AS (
  SELECT CASE WHEN regexp_full_match(regexp_replace(p0, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(p0, '^\s+|\s+$', '', 'g') AS INTEGER) END AS b_id,
         CASE WHEN regexp_full_match(p1, '[0-9]+') THEN TRY_CAST(p1 AS INTEGER) END AS b_year,
         p2 AS b_title_raw, trim(p2, ' ') AS b_title
  FROM tbp
  WHERE commas >= 2 AND CASE WHEN regexp_full_match(regexp_replace(p0, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(p0, '^\s+|\s+$', '', 'g') AS INTEGER) END IS NOT NULL
),
kb AS (
  SELECT b_id, b_title, b_year, regexp_replace(regexp_replace(lower(regexp_replace(b_title, '\s*\(\d{4}\)\s*$', '')), '^\s*(the|a|an)\s', ''), '[^a-z0-9]', '', 'g') AS title_key FROM tb
),
ma AS (
  SELECT CASE WHEN regexp_full_match(regexp_replace(movieId, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(movieId, '^\s+|\s+$', '', 'g') AS INTEGER) END AS movie_id, title, genres FROM movie_list_a
),
ka AS (
  SELECT movie_id, title, TRY_CAST(NULLIF(regexp_extract(title, '\((\d{4})\)\s*$', 1), '') AS INTEGER) AS a_year, regexp_replace(regexp_replace(lower(regexp_replace(title, '\s*\(\d{4}\)\s*$', '')), '^\s*(the|a|an)\s', ''), '[^a-z0-9]', '', 'g') AS title_key FROM ma
),
st AS (
  SELECT kb.b_id, kb.b_title, kb.b_year, ka.movie_id, ka.title, ka.a_year, kb.title_key
  FROM kb JOIN ka ON kb.title_key = ka.title_key AND kb.b_year = ka.a_year
  WHERE kb.title_key <> '' AND kb.b_year IS NOT NULL
),
um AS (
  SELECT b_id, b_title, b_year, title_key FROM kb WHERE b_id NOT IN (SELECT b_id FROM st)
),
fb AS (
  SELECT um.b_id, um.b_title, um.b_year, ka.movie_id, ka.title, ka.a_year, um.title_key
  FROM um JOIN ka ON um.title_key = ka.title_key
  WHERE um.title_key <> ''
),
br AS (
  SELECT b_id, b_title, b_year, movie_id, title, a_year, title_key FROM (
    SELECT *, row_number() OVER (
      PARTITION BY b_id, movie_id
      ORDER BY coalesce(b_year = a_year, false) DESC, b_title NULLS FIRST, b_year NULLS FIRST,
               title NULLS FIRST, a_year NULLS FIRST, title_key NULLS FIRST) AS rn
    FROM (SELECT * FROM st UNION ALL SELECT * FROM fb)
  ) WHERE rn = 1
)
SELECT b_id, min(b_title) AS b_title, count(*) AS links, list(movie_id ORDER BY movie_id NULLS LAST) AS movie_ids
FROM br GROUP BY b_id HAVING count(*) >= 2
