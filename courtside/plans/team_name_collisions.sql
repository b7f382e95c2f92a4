-- Full names carried by two or more team ids.
WITH sides AS (
  SELECT fetched_at, r.home_team.full_name AS full_name, r.home_team.id AS team_id
  FROM (SELECT fetched_at, unnest(data) AS r FROM game_pages WHERE data IS NOT NULL)
  UNION ALL
  SELECT fetched_at, r.visitor_team.full_name, r.visitor_team.id
  FROM (SELECT fetched_at, unnest(data) AS r FROM game_pages WHERE data IS NOT NULL)
)
SELECT p.full_name, p.team_id, CAST(n.ids AS INTEGER) AS ids_for_name, p.first_seen, p.last_seen
FROM (SELECT full_name, team_id, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
      FROM sides WHERE full_name IS NOT NULL AND team_id IS NOT NULL GROUP BY 1, 2) p
JOIN (SELECT full_name, count(DISTINCT team_id) AS ids FROM sides
      WHERE full_name IS NOT NULL AND team_id IS NOT NULL GROUP BY 1 HAVING count(DISTINCT team_id) >= 2) n
  USING (full_name)
