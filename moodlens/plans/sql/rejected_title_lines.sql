-- Corpus B title lines the parser drops, with the reason.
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
)
SELECT line_no, text AS line, CASE WHEN commas < 2 THEN 'fields' ELSE 'id' END AS reason
FROM tbp WHERE commas < 2 OR CASE WHEN regexp_full_match(regexp_replace(p0, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(p0, '^\s+|\s+$', '', 'g') AS INTEGER) END IS NULL
