-- Final games per season and winning-margin bucket.
WITH current_games AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT r.id AS game_id, r.date AS date, r.season AS season, r.postseason AS postseason,
           r.period AS period, r.status AS status, r."time" AS "time",
           r.home_team.id AS home_team_id, r.home_team.full_name AS home_team_name,
           r.home_team_score AS home_team_score,
           r.visitor_team.id AS visitor_team_id, r.visitor_team.full_name AS visitor_team_name,
           r.visitor_team_score AS visitor_team_score,
           fetched_at, crawl_id, feed, page,
           row_number() OVER (PARTITION BY r.id
                              ORDER BY fetched_at DESC, crawl_id DESC, feed DESC, page DESC) AS rn
    FROM (SELECT crawl_id, feed, page, fetched_at, unnest(data) AS r
          FROM game_pages WHERE data IS NOT NULL AND meta IS NOT NULL)
  ) WHERE rn = 1
),
finals AS (SELECT * FROM current_games WHERE status = 'Final')
SELECT season, bucket, count(*) AS games FROM (
  SELECT season, CASE WHEN m = 0 THEN '0' WHEN m <= 5 THEN '1-5' WHEN m <= 10 THEN '6-10'
                      WHEN m <= 20 THEN '11-20' WHEN m > 20 THEN '21+' END AS bucket
  FROM (SELECT season, abs(home_team_score - visitor_team_score) AS m FROM finals)
) WHERE bucket IS NOT NULL GROUP BY season, bucket
