-- Advertised totals of every landed feed next to what landed.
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
  FROM pages WHERE meta IS NOT NULL GROUP BY 1, 2, 3
)
SELECT t.table_name, t.crawl_id, t.feed, t.total_pages, t.total_count,
       l.landed_pages, l.landed_records
FROM totals t JOIN (
  SELECT table_name, crawl_id, feed, count(*) AS landed_pages,
         CAST(coalesce(sum(records), 0) AS BIGINT) AS landed_records
  FROM (SELECT table_name, crawl_id, feed, page, arg_max(records, fetched_at) AS records
        FROM pages WHERE meta IS NOT NULL GROUP BY 1, 2, 3, 4)
  GROUP BY 1, 2, 3
) l USING (table_name, crawl_id, feed)
