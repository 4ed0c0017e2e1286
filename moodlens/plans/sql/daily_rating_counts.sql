-- Unified rows and mean stars per UTC day and source.
WITH ra AS (
  SELECT CASE WHEN regexp_full_match(regexp_replace(userId, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(userId, '^\s+|\s+$', '', 'g') AS INTEGER) END AS user_id, CASE WHEN regexp_full_match(regexp_replace(movieId, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(movieId, '^\s+|\s+$', '', 'g') AS INTEGER) END AS movie_id,
         CASE WHEN regexp_full_match(regexp_replace(rating, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(rating, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS rating, CASE WHEN regexp_full_match(regexp_replace("timestamp", '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace("timestamp", '^\s+|\s+$', '', 'g') AS BIGINT) END AS epoch_s
  FROM rating_log_a
),
bl AS (
  SELECT file_name, line_no, line, is_header,
         last_value(CASE WHEN is_header THEN line_no END IGNORE NULLS)
           OVER (PARTITION BY file_name ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS header_line,
         last_value(CASE WHEN is_header THEN hid END IGNORE NULLS)
           OVER (PARTITION BY file_name ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS hid_filled
  FROM (
    SELECT file_name, line_no, line,
           coalesce(regexp_full_match(line, '[0-9]+:'), false) AS is_header,
           CASE WHEN regexp_full_match(line, '[0-9]+:') THEN TRY_CAST(regexp_extract(line, '^([0-9]+):', 1) AS INTEGER) END AS hid
    FROM rating_lines_b
  )
),
blk AS (
  SELECT bl.file_name, bl.line_no, bl.line, bl.is_header, bl.header_line, h.hid AS b_id
  FROM bl LEFT JOIN (
    SELECT file_name, line_no AS header_line,
           TRY_CAST(regexp_extract(line, '^([0-9]+):', 1) AS INTEGER) AS hid
    FROM rating_lines_b WHERE regexp_full_match(line, '[0-9]+:')
  ) h ON bl.file_name = h.file_name AND bl.header_line = h.header_line
),
rbp AS (
  SELECT file_name, line_no, line, b_id,
         CASE WHEN regexp_full_match(regexp_replace(string_split(line, ',')[1], '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(string_split(line, ',')[1], '^\s+|\s+$', '', 'g') AS INTEGER) END AS user_id,
         CASE WHEN regexp_full_match(regexp_replace(string_split(line, ',')[2], '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(string_split(line, ',')[2], '^\s+|\s+$', '', 'g') AS INTEGER) END AS rating,
         CASE WHEN regexp_full_match(regexp_replace(string_split(line, ',')[3], '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(regexp_replace(string_split(line, ',')[3], '^\s+|\s+$', '', 'g') AS DATE) END AS rated_on
  FROM blk WHERE NOT is_header
),
tbd AS (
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
),
un AS (
  SELECT ra.user_id, ra.movie_id, br.b_id, ra.rating, 'a' AS source,
         CASE WHEN ra.epoch_s BETWEEN -62135596800 AND 253402300799
              THEN CAST(TIMESTAMP '1970-01-01 00:00:00' + to_seconds(ra.epoch_s) AS TIMESTAMP) END AS event_ts
  FROM ra JOIN br ON ra.movie_id = br.movie_id
  UNION ALL
  SELECT rbp.user_id, br.movie_id, rbp.b_id, CAST(rbp.rating AS DOUBLE) AS rating, 'b' AS source,
         CAST(rbp.rated_on AS TIMESTAMP) AS event_ts
  FROM rbp JOIN br ON rbp.b_id = br.b_id
)
SELECT CAST(event_ts AS DATE) AS day, source, count(*) AS ratings, avg(rating) AS mean_rating
FROM un WHERE event_ts IS NOT NULL GROUP BY ALL
