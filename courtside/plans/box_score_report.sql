-- Flagship report: each team-feed game occurrence joined on game id to its per-game-feed lines.
WITH occurrences AS (
  SELECT feed, r.id AS game_id,
         r.home_team.full_name AS home_team_name, r.home_team.id AS home_team_id,
         r.home_team_score AS home_team_score,
         r.visitor_team.full_name AS visitor_team_name, r.visitor_team_score AS visitor_team_score,
         row_number() OVER (PARTITION BY feed, r.id
                            ORDER BY fetched_at DESC, crawl_id DESC, page DESC) AS rn
  FROM (SELECT feed, fetched_at, crawl_id, page, unnest(data) AS r
        FROM game_pages
        WHERE data IS NOT NULL AND meta IS NOT NULL
          AND feed IN ('seasons[]=2021&team_ids[]=1', 'seasons[]=2021&team_ids[]=13',
                       'seasons[]=2021&team_ids[]=17', 'seasons[]=2021&team_ids[]=24'))
), lines AS (
  SELECT r.id AS stat_id, r.game.id AS game_id, r.team.id AS team_id,
         r.player.first_name || ' ' || r.player.last_name AS player_name,
         CAST(r.pts AS INTEGER) AS points,
         row_number() OVER (PARTITION BY r.id
                            ORDER BY fetched_at DESC, crawl_id DESC, feed DESC, page DESC) AS rn
  FROM (SELECT feed, fetched_at, crawl_id, page, unnest(data) AS r
        FROM stat_pages
        WHERE data IS NOT NULL AND meta IS NOT NULL
          AND regexp_full_match(feed, 'seasons\[\]=[0-9]+&game_ids\[\]=[0-9]+'))
)
SELECT o.game_id, o.home_team_name, o.home_team_score, o.visitor_team_name,
       o.visitor_team_score, l.team_id, l.player_name, l.points,
       CASE WHEN l.team_id = o.home_team_id THEN o.home_team_name ELSE o.visitor_team_name END AS team,
       CAST(0 AS INTEGER) AS nb_steals
FROM occurrences o JOIN lines l ON l.game_id = o.game_id
WHERE o.rn = 1 AND l.rn = 1
