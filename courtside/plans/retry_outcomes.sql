-- Outcome of every requested page after retries.
SELECT crawl_id, endpoint, feed, page, CAST(count(*) AS INTEGER) AS attempts,
       (array_agg(http_status ORDER BY requested_at DESC, request_id DESC))[1] AS last_status,
       bool_or(coalesce(http_status = 200, false)) AS succeeded,
       NOT bool_or(coalesce(http_status = 200, false)) AS gave_up
FROM fetch_log GROUP BY 1, 2, 3, 4
