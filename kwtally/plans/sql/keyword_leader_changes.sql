-- Each arrival of listed files that gives a keyword a new leading entity.
-- Every total ever reached is compared with those of all earlier arrivals.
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
arrived AS (
  SELECT keyword, entity, listed_at, count(*) AS cnt FROM hits JOIN crawl_files USING (path)
  WHERE listed_at IS NOT NULL GROUP BY keyword, entity, listed_at
),
totals AS (
  SELECT keyword, entity, listed_at, sum(cnt) OVER (PARTITION BY keyword, entity ORDER BY listed_at) AS cnt FROM arrived
),
arrivals AS (
  SELECT DISTINCT keyword, listed_at FROM arrived
),
leaders AS (
  SELECT a.keyword, a.listed_at, t.entity, t.cnt
  FROM arrivals a JOIN totals t ON t.keyword = a.keyword AND t.listed_at <= a.listed_at
  QUALIFY row_number() OVER (PARTITION BY a.keyword, a.listed_at ORDER BY t.cnt DESC, t.entity) = 1
),
changes AS (
  SELECT *, lag(entity) OVER (PARTITION BY keyword ORDER BY listed_at) AS previous FROM leaders
)
SELECT keyword, timezone('UTC', listed_at) AS changed_at, entity, previous, cnt::BIGINT AS cnt
FROM changes WHERE entity IS DISTINCT FROM previous
