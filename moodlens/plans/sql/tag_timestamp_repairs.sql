-- Distinct tag timestamp texts that are not clean epochs, their repair and count.
SELECT "timestamp" AS raw_timestamp,
       TRY_CAST(NULLIF(regexp_replace("timestamp", '[^0-9]', '', 'g'), '') AS BIGINT) AS repaired,
       count(*) AS rows
FROM tag_log_a
WHERE "timestamp" IS NULL OR NOT regexp_full_match("timestamp", '[0-9]+')
GROUP BY "timestamp"
