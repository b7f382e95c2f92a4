WITH spans AS (
  SELECT endpoint, crawl_id, min(requested_at) AS started, max(requested_at) AS ended
  FROM fetch_log GROUP BY endpoint, crawl_id
),
pages AS (SELECT DISTINCT endpoint, crawl_id, feed, page FROM fetch_log),
shared AS (
  SELECT a.endpoint, a.crawl_id AS crawl_a, b.crawl_id AS crawl_b, count(*) AS n
  FROM pages a JOIN pages b ON a.endpoint = b.endpoint AND a.feed = b.feed AND a.page = b.page
    AND a.crawl_id < b.crawl_id
  GROUP BY ALL
)
SELECT a.endpoint, a.crawl_id AS crawl_a, b.crawl_id AS crawl_b, greatest(a.started, b.started) AS overlap_start,
       least(a.ended, b.ended) AS overlap_end, coalesce(s.n, 0) AS shared_pages
FROM spans a JOIN spans b ON a.endpoint = b.endpoint AND a.crawl_id < b.crawl_id
  AND a.started <= b.ended AND b.started <= a.ended
LEFT JOIN shared s ON s.endpoint = a.endpoint AND s.crawl_a = a.crawl_id AND s.crawl_b = b.crawl_id
