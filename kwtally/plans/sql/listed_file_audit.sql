-- Per listed file: skip flag, line statistics and hits.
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
SELECT f.path, url_decode(replace(string_split(f.path, '/')[-1], '+', '%2B')) AS entity,
       starts_with(url_decode(replace(string_split(f.path, '/')[-1], '+', '%2B')), '_') OR starts_with(url_decode(replace(string_split(f.path, '/')[-1], '+', '%2B')), '.') AS skipped,
       coalesce(p.lines, 0) AS lines, coalesce(p.repeated_rows, 0) AS repeated_rows,
       coalesce(p.null_lines, 0) AS null_lines, coalesce(x.hits, 0) AS hits
FROM crawl_files f
LEFT JOIN (SELECT path, count(*) AS lines, CAST(sum(copies - 1) AS BIGINT) AS repeated_rows,
                  count(*) FILTER (WHERE line IS NULL) AS null_lines
           FROM lines GROUP BY path) p USING (path)
LEFT JOIN (SELECT path, count(*) AS hits FROM hits GROUP BY path) x USING (path)
