-- Hourly request health per endpoint.
SELECT endpoint, date_trunc('hour', requested_at) AS hour, count(*) AS requests,
       count(*) FILTER (WHERE http_status = 200) AS ok,
       count(*) FILTER (WHERE http_status IS NOT NULL AND http_status <> 200) AS http_errors,
       count(*) FILTER (WHERE http_status IS NULL) AS timeouts,
       CAST(count(*) FILTER (WHERE http_status IS NULL OR http_status <> 200) AS DOUBLE) / count(*) AS error_share
FROM fetch_log GROUP BY 1, 2
