-- Per block: id, non-header lines, fully parsed lines and day range.
WITH bl AS (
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
)
SELECT file_name, header_line,
       max(CASE WHEN is_header THEN b_id END) AS b_id,
       count(*) FILTER (WHERE NOT is_header) AS lines,
       count(*) FILTER (WHERE NOT is_header AND d IS NOT NULL AND u IS NOT NULL AND r IS NOT NULL) AS parsed,
       min(d) AS first_day, max(d) AS last_day
FROM (
  SELECT *, CASE WHEN NOT is_header THEN CASE WHEN regexp_full_match(regexp_replace(string_split(line, ',')[3], '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(regexp_replace(string_split(line, ',')[3], '^\s+|\s+$', '', 'g') AS DATE) END END AS d,
         CASE WHEN regexp_full_match(regexp_replace(string_split(line, ',')[1], '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(string_split(line, ',')[1], '^\s+|\s+$', '', 'g') AS INTEGER) END AS u,
         CASE WHEN regexp_full_match(regexp_replace(string_split(line, ',')[2], '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(string_split(line, ',')[2], '^\s+|\s+$', '', 'g') AS INTEGER) END AS r
  FROM blk WHERE header_line IS NOT NULL
) GROUP BY file_name, header_line
