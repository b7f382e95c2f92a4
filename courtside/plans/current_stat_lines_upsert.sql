-- Current stat lines: the latest landing of every line id.
WITH current_lines AS (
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
SELECT stat_id, game_id, season, team_id, player_id, player_team_id, first_name, last_name,
       min, pts, ast, stl, reb, blk, turnover, fetched_at
FROM current_lines
