-- Requests and failures per endpoint and ten-minute window of request time.
SELECT endpoint, to_timestamp(floor(epoch_us(requested_at) / 600000000) * 600) AS window_start,
       count(*) AS requests,
       count(*) FILTER (WHERE http_status IS NULL OR http_status <> 200) AS failures
FROM fetch_log GROUP BY 1, 2
