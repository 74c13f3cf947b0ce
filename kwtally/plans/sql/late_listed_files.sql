-- Files a two-day watermark drops, with how late they were.
WITH arrivals AS (
  SELECT listed_at, max(modified_at) AS newest FROM crawl_files GROUP BY listed_at
), seen AS (
  SELECT listed_at, max(newest) OVER (ORDER BY listed_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_seen
  FROM arrivals
), listing AS (
  SELECT f.path, f.modified_at, f.listed_at, s.max_seen,
         s.max_seen IS NOT NULL AND f.modified_at < s.max_seen - INTERVAL 2 DAY AS late
  FROM crawl_files f JOIN seen s USING (listed_at)
)
SELECT path, timezone('UTC', modified_at) AS modified_at, timezone('UTC', listed_at) AS listed_at, timezone('UTC', max_seen) AS max_seen
FROM listing WHERE late
