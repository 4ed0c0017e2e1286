-- Standardised feature vectors of every scored title with a year.
WITH cat AS (
  SELECT show_id, title, description, listed_in AS categories, CASE WHEN regexp_full_match(regexp_replace(release_year, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(release_year, '^\s+|\s+$', '', 'g') AS INTEGER) END AS release_year
  FROM title_catalog WHERE lower(type) = 'movie' AND title IS NOT NULL
),
c_tok AS (
  SELECT show_id AS id, description,
         list_transform(list_filter(string_split_regex(description, '\s+'), lambda t: t <> ''),
                        lambda t: regexp_replace(t, '^[[:punct:]]+|[[:punct:]]+$', '', 'g')) AS w
  FROM cat
),
c_pos AS (
  SELECT id, description, w, list_transform(w, lambda x: lower(x)) AS lw,
         coalesce(list_position(list_transform(w, lambda x: lower(x)), 'but'), 0) AS but_pos
  FROM c_tok
),
c_hit AS (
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
        FROM (SELECT *, unnest(generate_series(1, len(w))) AS i FROM c_pos)
      ) t JOIN valence_lexicon lex ON t.lword = lex.token
      WHERE t.lword <> ''
    )))
  ) GROUP BY id
),
c_scored AS (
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
        FROM cat
      ) src LEFT JOIN c_hit h ON src.show_id = h.id
    ) src
  ) src
),
fi AS (
  SELECT show_id, title, description, categories, release_year, mood, c AS compound, CASE WHEN categories IS NULL OR categories = '' THEN 'General' ELSE CASE WHEN contains(trim(split_part(lower(categories), ',', 1)), 'drama') THEN 'Drama' WHEN contains(trim(split_part(lower(categories), ',', 1)), 'comedy') THEN 'Comedy' WHEN contains(trim(split_part(lower(categories), ',', 1)), 'romance') THEN 'Romance' WHEN contains(trim(split_part(lower(categories), ',', 1)), 'action') THEN 'Action' WHEN contains(trim(split_part(lower(categories), ',', 1)), 'thriller') OR contains(trim(split_part(lower(categories), ',', 1)), 'crime') THEN 'Thriller' WHEN contains(trim(split_part(lower(categories), ',', 1)), 'document') THEN 'Documentary' WHEN contains(trim(split_part(lower(categories), ',', 1)), 'animation') OR contains(trim(split_part(lower(categories), ',', 1)), 'anime') THEN 'Animation' WHEN contains(trim(split_part(lower(categories), ',', 1)), 'family') OR contains(trim(split_part(lower(categories), ',', 1)), 'children') THEN 'Family' WHEN contains(trim(split_part(lower(categories), ',', 1)), 'horror') THEN 'Horror' WHEN contains(trim(split_part(lower(categories), ',', 1)), 'scifi') OR contains(trim(split_part(lower(categories), ',', 1)), 'sci-fi') OR contains(trim(split_part(lower(categories), ',', 1)), 'science') OR contains(trim(split_part(lower(categories), ',', 1)), 'fantasy') THEN 'SciFiFantasy' ELSE 'General' END END AS genre,
         sin((release_year - 2000) / 10.0) AS year_sin, cos((release_year - 2000) / 10.0) AS year_cos
  FROM c_scored WHERE release_year IS NOT NULL
),
gslots AS (
  SELECT genre, titles, CAST(row_number() OVER (ORDER BY titles DESC, genre ASC) - 1 AS INTEGER) AS slot
  FROM (SELECT genre, count(*) AS titles FROM fi GROUP BY genre)
),
rawv AS (
  SELECT fi.*, [compound, year_sin, year_cos] || list_transform(g.gl, lambda x: CASE WHEN fi.genre = x THEN 1.0 ELSE 0.0 END) AS raw
  FROM fi, (SELECT list(genre ORDER BY slot) AS gl FROM gslots) g
),
mom AS (
  SELECT k - 1 AS slot, avg(x) AS mean, coalesce(stddev_samp(x), 0.0) AS std
  FROM (SELECT unnest(raw) AS x, unnest(generate_series(1, len(raw))) AS k FROM rawv)
  GROUP BY k
),
feat AS (
  SELECT r.show_id, r.title, r.description, r.categories, r.release_year, r.mood, r.compound, r.genre,
         list_transform(generate_series(1, len(r.raw)),
           lambda k: CASE WHEN m.stds[k] = 0 THEN 0.0 ELSE (r.raw[k] - m.means[k]) / m.stds[k] END) AS features
  FROM rawv r, (SELECT list(mean ORDER BY slot) AS means, list(std ORDER BY slot) AS stds FROM mom) m
)
SELECT * FROM feat
