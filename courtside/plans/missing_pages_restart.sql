-- Advertised pages of each crawl and feed that never landed as a valid row.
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
),
totals AS (
  SELECT table_name, crawl_id, feed,
         arg_max(meta.total_pages, ROW(fetched_at, -page)) AS total_pages,
         arg_max(meta.total_count, ROW(fetched_at, -page)) AS total_count
  FROM pages WHERE valid GROUP BY 1, 2, 3
)
SELECT table_name, crawl_id, feed, n AS page
FROM totals, LATERAL (SELECT unnest(range(1, total_pages + 1)) AS n) r
WHERE total_pages >= 1
  AND NOT EXISTS (SELECT 1 FROM pages p WHERE p.valid AND p.table_name = totals.table_name
                  AND p.crawl_id = totals.crawl_id AND p.feed = totals.feed AND p.page = r.n)
