-- Do the players points of each final game add up to its scores?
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
finals AS (SELECT * FROM current_games WHERE status = 'Final'),
current_lines AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT r.id AS stat_id, r.min AS min, r.pts AS pts, r.ast AS ast, r.stl AS stl, r.blk AS blk,
           r.reb AS reb, r.oreb AS oreb, r.dreb AS dreb, r.turnover AS turnover, r.pf AS pf,
           r.fgm AS fgm, r.fga AS fga, r.fg3m AS fg3m, r.fg3a AS fg3a, r.ftm AS ftm, r.fta AS fta,
           r.game.id AS game_id, r.game.date AS game_date_text, r.game.season AS season,
           r.team.id AS team_id, r.player.id AS player_id, r.player.team_id AS player_team_id,
           r.player.first_name AS first_name, r.player.last_name AS last_name,
           fetched_at, crawl_id, feed, page,
           row_number() OVER (PARTITION BY r.id
                              ORDER BY fetched_at DESC, crawl_id DESC, feed DESC, page DESC) AS rn
    FROM (SELECT crawl_id, feed, page, fetched_at, unnest(data) AS r
          FROM stat_pages WHERE data IS NOT NULL AND meta IS NOT NULL)
  ) WHERE rn = 1
)
SELECT g.game_id, g.home_team_score,
       CAST(coalesce(sum(l.pts) FILTER (WHERE l.team_id = g.home_team_id), 0) AS BIGINT) AS home_sum,
       g.visitor_team_score,
       CAST(coalesce(sum(l.pts) FILTER (WHERE l.team_id = g.visitor_team_id), 0) AS BIGINT) AS visitor_sum,
       count(*) FILTER (WHERE NOT coalesce(l.team_id = g.home_team_id OR l.team_id = g.visitor_team_id, false)) AS other_lines,
       count(*) FILTER (WHERE l.pts IS NULL) AS null_pts,
       coalesce(coalesce(sum(l.pts) FILTER (WHERE l.team_id = g.home_team_id), 0) = g.home_team_score
            AND coalesce(sum(l.pts) FILTER (WHERE l.team_id = g.visitor_team_id), 0) = g.visitor_team_score, false) AS consistent
FROM finals g JOIN current_lines l ON l.game_id = g.game_id
GROUP BY g.game_id, g.home_team_score, g.visitor_team_score
