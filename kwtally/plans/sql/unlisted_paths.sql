-- Captured paths missing from the listing.
SELECT path, url_decode(replace(string_split(path, '/')[-1], '+', '%2B')) AS entity, count(DISTINCT "offset") AS lines, count(*) AS rows
FROM page_lines WHERE path NOT IN (SELECT path FROM crawl_files) GROUP BY path
