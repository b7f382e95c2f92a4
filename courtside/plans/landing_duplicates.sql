-- Landings that occur in more than one row.
WITH pages AS (
  SELECT 'game_pages' AS table_name, crawl_id, feed, page, fetched_at, meta,
         CASE WHEN data IS NOT NULL THEN len(data) END AS records,
         data IS NOT NULL AND meta IS NOT NULL AS valid,
         data IS NOT NULL AND len(list_filter(data, lambda r: r.id IS NULL)) > 0 AS has_null_id
  FROM game_pages
  UNION ALL
  SELECT 'stat_pages', crawl_id, feed, page, fetched_at, meta,
         CASE WHEN data IS NOT NULL THEN len(data) END,
         data IS NOT NULL AND meta IS NOT NULL,
         data IS NOT NULL AND len(list_filter(data, lambda r: r.id IS NULL)) > 0
  FROM stat_pages
)
SELECT table_name, crawl_id, feed, page, fetched_at, count(*) AS copies
FROM pages GROUP BY 1, 2, 3, 4, 5 HAVING count(*) > 1
