-- Runs of equal (status, scores) per game, with validity intervals.
WITH obs AS (
  SELECT r.id AS game_id, r.status AS status, r.home_team_score AS home_team_score,
         r.visitor_team_score AS visitor_team_score, fetched_at
  FROM (SELECT fetched_at, unnest(data) AS r FROM game_pages WHERE data IS NOT NULL AND meta IS NOT NULL)
)
SELECT game_id, status, home_team_score, visitor_team_score, fetched_at AS valid_from,
       lead(fetched_at) OVER (PARTITION BY game_id ORDER BY fetched_at) AS valid_to
FROM (
  SELECT *, lag(ROW(status, home_team_score, visitor_team_score))
              OVER (PARTITION BY game_id ORDER BY fetched_at) AS prev,
            row_number() OVER (PARTITION BY game_id ORDER BY fetched_at) AS rn
  FROM (SELECT DISTINCT * FROM obs)
) WHERE rn = 1 OR prev IS DISTINCT FROM ROW(status, home_team_score, visitor_team_score)
