-- Watchlist team names resolved to the id of their first occurrence.
WITH sides AS (
  SELECT fetched_at, crawl_id, page, pos, 0 AS side_rank, r.home_team.full_name AS full_name, r.home_team.id AS team_id
  FROM (SELECT *, unnest(data) AS r, generate_subscripts(data, 1) AS pos FROM game_pages
        WHERE feed = '' AND data IS NOT NULL)
  UNION ALL
  SELECT fetched_at, crawl_id, page, pos, 1, r.visitor_team.full_name, r.visitor_team.id
  FROM (SELECT *, unnest(data) AS r, generate_subscripts(data, 1) AS pos FROM game_pages
        WHERE feed = '' AND data IS NOT NULL)
), first_ids AS (
  SELECT full_name, team_id FROM (
    SELECT full_name, team_id,
           row_number() OVER (PARTITION BY full_name ORDER BY fetched_at, crawl_id, page, pos, side_rank) AS rn
    FROM sides WHERE full_name IS NOT NULL) WHERE rn = 1
)
SELECT n.team_name, f.team_id, n.team_name || ' (ID: ' || f.team_id || ')' AS label
FROM (SELECT DISTINCT team_name FROM watchlists WHERE team_name IS NOT NULL) n
JOIN first_ids f ON f.full_name = n.team_name
