-- Counts that changed between consecutive saved reports.
WITH dedup AS (
  SELECT path, "offset", any_value(value) AS value FROM report_lines GROUP BY path, "offset"
), split AS (
  SELECT path, "offset", regexp_replace(path, '/[^/]*$', '') AS run, value,
         split_part(value, chr(9), 1) AS k, split_part(value, chr(9), 2) AS n,
         length(value) - length(replace(value, chr(9), '')) AS tabs
  FROM dedup
), parsed AS (
  SELECT path, "offset", run, value,
         CASE
           WHEN value = '' THEN NULL
           WHEN tabs = 0 THEN 'no_tab'
           WHEN tabs > 1 THEN 'extra_field'
           WHEN NOT regexp_matches(k, ':[^:]+$') THEN 'no_colon'
           WHEN NOT regexp_matches(n, '^ *[+-]?[0-9]+ *$')
                OR TRY_CAST(replace(trim(n), '+', '') AS BIGINT) IS NULL THEN 'bad_count'
         END AS reason,
         regexp_extract(k, '(?s)^(.*):[^:]*$', 1) AS entity,
         regexp_extract(k, ':([^:]*)$', 1) AS keyword,
         TRY_CAST(replace(trim(n), '+', '') AS BIGINT) AS cnt
  FROM split
), good AS (
  SELECT path, "offset", run, entity, keyword, cnt FROM parsed WHERE value <> '' AND reason IS NULL
), per_run AS (
  SELECT run, entity, keyword, CAST(sum(cnt) AS BIGINT) AS cnt FROM good GROUP BY run, entity, keyword
), runs AS (
  SELECT run, row_number() OVER (ORDER BY run) AS idx FROM (SELECT DISTINCT run FROM good)
), cur AS (
  SELECT r.idx, p.entity, p.keyword, p.cnt FROM per_run p JOIN runs r USING (run)
), pairs AS (
  SELECT coalesce(c.idx, n.idx + 1) AS idx, coalesce(c.entity, n.entity) AS entity,
         coalesce(c.keyword, n.keyword) AS keyword, coalesce(n.cnt, 0) AS previous_cnt, coalesce(c.cnt, 0) AS cnt
  FROM cur c FULL OUTER JOIN cur n ON c.idx = n.idx + 1 AND c.entity = n.entity AND c.keyword = n.keyword
)
SELECT r.run, p_run.run AS previous_run, entity, keyword, previous_cnt, cnt, cnt - previous_cnt AS change
FROM pairs JOIN runs r ON r.idx = pairs.idx JOIN runs p_run ON p_run.idx = pairs.idx - 1
WHERE cnt <> previous_cnt
