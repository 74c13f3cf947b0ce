-- Keyword hits per speaker role.
-- A token lower-cases (Unicode default) to one of these ASCII keywords exactly
-- when it is ASCII and equal ignoring case: no other letter lower-cases to
-- an ASCII letter except the Kelvin sign, and no keyword holds a 'k'.
WITH tokens AS (
  SELECT NULL AS path, NULL AS "offset", role AS entity, unnest(regexp_extract_all(text, '[^ .:;\-_,+#&<>\[\]()/\\"\r\n]+')) AS token
  FROM conversations
  WHERE role IS NOT NULL
),
hits AS (
  SELECT path, "offset", entity, lower(token) AS keyword
  FROM tokens
  WHERE lower(token) IN ('the', 'und', 'que', 'orre')
    AND NOT regexp_matches(token, '[^\x00-\x7F]')
),
counts AS (
  SELECT entity, keyword, count(*) AS cnt FROM hits GROUP BY entity, keyword
)
SELECT entity, keyword, cnt FROM counts
