-- Typed corpus B titles from Latin-1 lines split on the first two commas.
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
)
SELECT b_id, b_year, b_title_raw, b_title FROM tb
