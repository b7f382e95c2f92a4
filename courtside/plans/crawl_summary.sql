-- Per table and landing run: rows, landings, valid pages, error rows, time span.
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
SELECT table_name, crawl_id, count(*) AS rows,
       count(DISTINCT ROW(feed, page, fetched_at)) AS landings,
       count(DISTINCT CASE WHEN valid THEN ROW(feed, page) END) AS pages,
       count(*) FILTER (WHERE NOT valid) AS error_rows,
       min(fetched_at) AS first_fetched, max(fetched_at) AS last_fetched
FROM pages GROUP BY 1, 2
