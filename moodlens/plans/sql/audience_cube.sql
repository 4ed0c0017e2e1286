-- Audience figures for each way to keep or total source, year, genre and mood.
WITH unified AS (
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
  SELECT * FROM un
),
moods AS (
  WITH ma AS (
    SELECT CASE WHEN regexp_full_match(regexp_replace(movieId, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(movieId, '^\s+|\s+$', '', 'g') AS INTEGER) END AS movie_id, title, genres FROM movie_list_a
  ),
  fbm AS (
    SELECT movie_id, title, concat_ws(' ', 'A movie tagged as', categories, 'titled', title) AS description,
           categories, TRY_CAST(NULLIF(regexp_extract(title, '(?s).*\((\d{4})\)', 1), '') AS INTEGER) AS release_year
    FROM (SELECT movie_id, title,
                 CASE WHEN genres IS NULL OR genres = '(no genres listed)' THEN 'General' ELSE genres END AS categories
          FROM ma)
  ),
  f_tok AS (
    SELECT movie_id AS id, description,
           list_transform(list_filter(string_split_regex(description, '\s+'), lambda t: t <> ''),
                          lambda t: regexp_replace(t, '^[[:punct:]]+|[[:punct:]]+$', '', 'g')) AS w
    FROM fbm
  ),
  f_pos AS (
    SELECT id, description, w, list_transform(w, lambda x: lower(x)) AS lw,
           coalesce(list_position(list_transform(w, lambda x: lower(x)), 'but'), 0) AS but_pos
    FROM f_tok
  ),
  f_hit AS (
    SELECT id,
           sum(
             v3
             * (CASE WHEN but_pos > 0 AND i < but_pos THEN CAST('0.5' AS DECIMAL(2,1))
                     WHEN but_pos > 0 AND i > but_pos THEN CAST('1.5' AS DECIMAL(2,1)) ELSE CAST('1' AS DECIMAL(2,1)) END)
           ) AS s
    FROM (
      SELECT *, CAST(CASE b3 WHEN 'not' THEN v2 * CAST('-0.74' AS DECIMAL(3,2))
                            WHEN 'more' THEN v2 + CASE WHEN v2 < 0 THEN -CAST('0.2637' AS DECIMAL(8,5)) ELSE CAST('0.2637' AS DECIMAL(8,5)) END
                            WHEN 'less' THEN v2 - CASE WHEN v2 < 0 THEN -CAST('0.2637' AS DECIMAL(8,5)) ELSE CAST('0.2637' AS DECIMAL(8,5)) END ELSE v2 END AS DECIMAL(30,12)) AS v3
      FROM (
      SELECT *, CAST(CASE b2 WHEN 'not' THEN v1 * CAST('-0.74' AS DECIMAL(3,2))
                            WHEN 'more' THEN v1 + CASE WHEN v1 < 0 THEN -CAST('0.27835' AS DECIMAL(8,5)) ELSE CAST('0.27835' AS DECIMAL(8,5)) END
                            WHEN 'less' THEN v1 - CASE WHEN v1 < 0 THEN -CAST('0.27835' AS DECIMAL(8,5)) ELSE CAST('0.27835' AS DECIMAL(8,5)) END ELSE v1 END AS DECIMAL(30,12)) AS v2
      FROM (
      SELECT *, CAST(CASE b1 WHEN 'not' THEN v0 * CAST('-0.74' AS DECIMAL(3,2))
                            WHEN 'more' THEN v0 + CASE WHEN v0 < 0 THEN -CAST('0.293' AS DECIMAL(8,5)) ELSE CAST('0.293' AS DECIMAL(8,5)) END
                            WHEN 'less' THEN v0 - CASE WHEN v0 < 0 THEN -CAST('0.293' AS DECIMAL(8,5)) ELSE CAST('0.293' AS DECIMAL(8,5)) END ELSE v0 END AS DECIMAL(30,12)) AS v1
      FROM (
        SELECT t.*, CAST(CAST(lex.valence AS DECIMAL(9,6)) + sign(lex.valence)
                 * CASE WHEN t.word = upper(t.word) AND t.word <> lower(t.word) AND t.description <> upper(t.description)
                        THEN CAST('0.733' AS DECIMAL(4,3)) ELSE CAST('0' AS DECIMAL(4,3)) END AS DECIMAL(30,12)) AS v0
        FROM (
          SELECT id, description, but_pos, i, w[i] AS word, lw[i] AS lword,
               CASE WHEN i <= 1 THEN '' WHEN lw[i - 1] IN ('very', 'extremely', 'really', 'incredibly', 'so') THEN 'more'
                    WHEN lw[i - 1] IN ('slightly', 'somewhat', 'barely') THEN 'less'
                    WHEN lw[i - 1] IN ('not', 'never', 'no', 'without') THEN 'not' ELSE '' END AS b1,
               CASE WHEN i <= 2 THEN '' WHEN lw[i - 2] IN ('very', 'extremely', 'really', 'incredibly', 'so') THEN 'more'
                    WHEN lw[i - 2] IN ('slightly', 'somewhat', 'barely') THEN 'less'
                    WHEN lw[i - 2] IN ('not', 'never', 'no', 'without') THEN 'not' ELSE '' END AS b2,
               CASE WHEN i <= 3 THEN '' WHEN lw[i - 3] IN ('very', 'extremely', 'really', 'incredibly', 'so') THEN 'more'
                    WHEN lw[i - 3] IN ('slightly', 'somewhat', 'barely') THEN 'less'
                    WHEN lw[i - 3] IN ('not', 'never', 'no', 'without') THEN 'not' ELSE '' END AS b3
          FROM (SELECT *, unnest(generate_series(1, len(w))) AS i FROM f_pos)
        ) t JOIN valence_lexicon lex ON t.lword = lex.token
        WHERE t.lword <> ''
      )))
    ) GROUP BY id
  ),
  f_scored AS (
    SELECT src.*, CASE WHEN c <= -0.35 THEN 'Dark' WHEN c < 0.15 THEN 'Neutral' WHEN c < 0.45 THEN 'Positive' ELSE 'Inspirational' END AS mood
    FROM (
      SELECT src.*, coalesce(round(total / sqrt(total * total + 15), 4), 0.0) AS c FROM (
        SELECT src.*,
               CAST(CASE WHEN h.s > 0 THEN h.s + amp WHEN h.s < 0 THEN h.s - amp ELSE h.s END AS DOUBLE) AS total
        FROM (
          SELECT *, CAST('0.292' AS DECIMAL(4,3)) * least(coalesce(length(description) - length(replace(description, '!', '')), 0), 4)
                 + CASE WHEN coalesce(length(description) - length(replace(description, '?', '')), 0) > 3 THEN CAST('0.96' AS DECIMAL(4,3))
                        WHEN coalesce(length(description) - length(replace(description, '?', '')), 0) >= 2
                        THEN CAST('0.18' AS DECIMAL(4,3)) * (length(description) - length(replace(description, '?', '')))
                        ELSE CAST('0' AS DECIMAL(4,3)) END AS amp
          FROM fbm
        ) src LEFT JOIN f_hit h ON src.movie_id = h.id
      ) src
    ) src
  )
  SELECT movie_id, title, description, categories, release_year, c AS compound, mood FROM f_scored
),
movies AS (SELECT movie_id, min(CASE WHEN categories IS NULL OR categories = '' THEN 'General' ELSE CASE WHEN contains(trim(split_part(lower(categories), ',', 1)), 'drama') THEN 'Drama' WHEN contains(trim(split_part(lower(categories), ',', 1)), 'comedy') THEN 'Comedy' WHEN contains(trim(split_part(lower(categories), ',', 1)), 'romance') THEN 'Romance' WHEN contains(trim(split_part(lower(categories), ',', 1)), 'action') THEN 'Action' WHEN contains(trim(split_part(lower(categories), ',', 1)), 'thriller') OR contains(trim(split_part(lower(categories), ',', 1)), 'crime') THEN 'Thriller' WHEN contains(trim(split_part(lower(categories), ',', 1)), 'document') THEN 'Documentary' WHEN contains(trim(split_part(lower(categories), ',', 1)), 'animation') OR contains(trim(split_part(lower(categories), ',', 1)), 'anime') THEN 'Animation' WHEN contains(trim(split_part(lower(categories), ',', 1)), 'family') OR contains(trim(split_part(lower(categories), ',', 1)), 'children') THEN 'Family' WHEN contains(trim(split_part(lower(categories), ',', 1)), 'horror') THEN 'Horror' WHEN contains(trim(split_part(lower(categories), ',', 1)), 'scifi') OR contains(trim(split_part(lower(categories), ',', 1)), 'sci-fi') OR contains(trim(split_part(lower(categories), ',', 1)), 'science') OR contains(trim(split_part(lower(categories), ',', 1)), 'fantasy') THEN 'SciFiFantasy' ELSE 'General' END END) AS genre, min(mood) AS mood FROM moods GROUP BY movie_id),
known AS (
  SELECT source, CAST(year(event_ts) AS INTEGER) AS year, genre, mood, rating, CASE WHEN user_id IS NOT NULL THEN source || user_id END AS person
  FROM unified LEFT JOIN movies USING (movie_id)
)
SELECT CAST(grouping(source, year, genre, mood) AS INTEGER) AS level, source, year, genre, mood,
       count(*) AS ratings, count(DISTINCT person) AS users, avg(rating) AS mean_rating
FROM known GROUP BY CUBE (source, year, genre, mood) HAVING count(*) > 0
