-- Home win share of final games by rest advantage, per season.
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
SELECT season, CAST(greatest(-3, least(3, home_rest - visitor_rest)) AS INTEGER) AS rest_advantage,
       count(*) AS games, count(*) FILTER (WHERE home_team_score > visitor_team_score) AS home_wins,
       CAST(count(*) FILTER (WHERE home_team_score > visitor_team_score) AS DOUBLE) / count(*) AS home_win_share
FROM (
  SELECT f.season, f.home_team_score, f.visitor_team_score,
         max(r.rest) FILTER (WHERE r.side = 'home') AS home_rest,
         max(r.rest) FILTER (WHERE r.side = 'visitor') AS visitor_rest
  FROM finals f JOIN (
    SELECT game_id, side,
           d - lag(d) OVER (PARTITION BY team_id ORDER BY d NULLS FIRST, game_id, side) AS rest
    FROM (SELECT game_id, 'home' AS side, home_team_id AS team_id, CAST(substr(date, 1, 10) AS DATE) AS d FROM finals
          UNION ALL
          SELECT game_id, 'visitor', visitor_team_id, CAST(substr(date, 1, 10) AS DATE) FROM finals)
  ) r ON r.game_id = f.game_id
  GROUP BY f.game_id, f.season, f.home_team_score, f.visitor_team_score
) WHERE home_rest IS NOT NULL AND visitor_rest IS NOT NULL
GROUP BY 1, 2
