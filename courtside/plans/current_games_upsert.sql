-- Current games: the latest landing of every game id.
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
)
SELECT game_id, CAST(substr(date, 1, 10) AS DATE) AS game_date, season, postseason, period,
       status, "time", home_team_id, home_team_name, home_team_score,
       visitor_team_id, visitor_team_name, visitor_team_score, fetched_at
FROM current_games
