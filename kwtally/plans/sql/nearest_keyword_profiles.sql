-- The three most similar keyword profiles per entity (cosine).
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
),
vec AS (
  SELECT entity,
         CAST(coalesce(sum(cnt) FILTER (WHERE keyword = 'education'), 0) AS DOUBLE) AS e,
         CAST(coalesce(sum(cnt) FILTER (WHERE keyword = 'politics'), 0) AS DOUBLE) AS p,
         CAST(coalesce(sum(cnt) FILTER (WHERE keyword = 'sports'), 0) AS DOUBLE) AS s,
         CAST(coalesce(sum(cnt) FILTER (WHERE keyword = 'agriculture'), 0) AS DOUBLE) AS g
  FROM counts GROUP BY entity
), norms AS (
  SELECT entity, e, p, s, g, sqrt(e * e + p * p + s * s + g * g) AS norm FROM vec
)
SELECT entity, rnk, other, similarity FROM (
  SELECT a.entity, b.entity AS other,
         (a.e * b.e + a.p * b.p + a.s * b.s + a.g * b.g) / (a.norm * b.norm) AS similarity,
         row_number() OVER (PARTITION BY a.entity
                            ORDER BY (a.e * b.e + a.p * b.p + a.s * b.s + a.g * b.g) / (a.norm * b.norm) DESC, b.entity) AS rnk
  FROM norms a JOIN norms b ON a.entity <> b.entity
) WHERE rnk <= 3
