-- Counts added day by day, with the last listing day that added to each key.
-- A token lower-cases (Unicode default) to one of these ASCII keywords exactly
-- when it is ASCII and equal ignoring case: no other letter lower-cases to
-- an ASCII letter except the Kelvin sign, and no keyword holds a 'k'.
WITH lines AS (
  SELECT path, "offset", entity, copies,
         CASE WHEN "offset" = 0 AND starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END AS line
  FROM (
    SELECT path, "offset", any_value(line) AS line, count(*) AS copies, url_decode(replace(string_split(path, '/')[-1], '+', '%2B')) AS entity
    FROM page_lines
    GROUP BY path, "offset"
  )
  WHERE NOT (starts_with(entity, '_') OR starts_with(entity, '.'))
),
tokens AS (
  SELECT path, "offset", entity, unnest(regexp_extract_all(line, '[^ .:;\-_,+#&<>\[\]()/\\"\r\n]+')) AS token
  FROM lines
),
hits AS (
  SELECT path, "offset", entity, lower(token) AS keyword
  FROM tokens
  WHERE lower(token) IN ('education', 'politics', 'sports', 'agriculture')
    AND NOT regexp_matches(token, '[^\x00-\x7F]')
),
counts AS (
  SELECT entity, keyword, count(*) AS cnt FROM hits GROUP BY entity, keyword
)
SELECT h.entity, h.keyword, count(*) AS cnt, max(CAST(timezone('UTC', f.listed_at) AS DATE)) AS last_batch
FROM hits h JOIN crawl_files f USING (path) GROUP BY h.entity, h.keyword
