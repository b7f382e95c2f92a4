WITH marked AS (
  SELECT *, requested_at > lag(requested_at) OVER w + INTERVAL 15 MINUTE AS pause
  FROM fetch_log WINDOW w AS (PARTITION BY endpoint ORDER BY requested_at, request_id)
),
numbered AS (
  SELECT *, sum(CASE WHEN pause THEN 1 ELSE 0 END) OVER (PARTITION BY endpoint ORDER BY requested_at, request_id) AS session
  FROM marked
)
SELECT endpoint, min(requested_at) AS started, max(requested_at) AS last_request, count(*) AS requests,
       count(*) FILTER (WHERE http_status IS DISTINCT FROM 200) AS failures, coalesce(sum(bytes), 0)::BIGINT AS bytes
FROM numbered GROUP BY endpoint, session
