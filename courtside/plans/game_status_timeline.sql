-- First sighting and first final sighting of each game.
WITH obs AS (
  SELECT r.id AS game_id, r.status AS status, r.home_team_score AS home_team_score,
         r.visitor_team_score AS visitor_team_score, fetched_at
  FROM (SELECT fetched_at, unnest(data) AS r FROM game_pages WHERE data IS NOT NULL AND meta IS NOT NULL)
)
SELECT game_id, min(fetched_at) AS first_seen,
       min(fetched_at) FILTER (WHERE status = 'Final') AS first_final, count(*) AS observations
FROM obs GROUP BY game_id
