-- Won-lost records per team and season from final games.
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
sides AS (
  SELECT game_id, season, status, 'home' AS side, home_team_id AS team_id, home_team_name AS team_name,
         home_team_score AS points, visitor_team_id AS opponent_id, visitor_team_score AS opponent_points
  FROM current_games
  UNION ALL
  SELECT game_id, season, status, 'visitor', visitor_team_id, visitor_team_name,
         visitor_team_score, home_team_id, home_team_score
  FROM current_games
)
SELECT team_id, season, arg_max(team_name, game_id) AS team_name, count(*) AS games,
       count(*) FILTER (WHERE points > opponent_points) AS wins,
       count(*) FILTER (WHERE points < opponent_points) AS losses,
       count(*) FILTER (WHERE points > opponent_points AND side = 'home') AS home_wins,
       CAST(coalesce(sum(points), 0) AS BIGINT) AS points_for,
       CAST(coalesce(sum(opponent_points), 0) AS BIGINT) AS points_against
FROM sides WHERE status = 'Final' GROUP BY team_id, season
