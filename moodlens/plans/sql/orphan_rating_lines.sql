-- Non-header lines above the first header of their file.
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
SELECT file_name, line_no, line FROM blk WHERE NOT is_header AND header_line IS NULL
