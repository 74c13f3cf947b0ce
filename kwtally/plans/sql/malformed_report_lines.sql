-- Malformed lines of the saved counts reports.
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
)
SELECT path, "offset", run, value, reason FROM parsed WHERE reason IS NOT NULL
