-- Ratings by scoring margin and opponents' ratings, after twenty half steps from 0.
WITH RECURSIVE games AS (
  SELECT * FROM (
    SELECT r.season AS season, r.status AS status, r.home_team.id AS home_id,
           r.visitor_team.id AS visitor_id, r.home_team_score - r.visitor_team_score AS margin,
           row_number() OVER (PARTITION BY r.id
                              ORDER BY fetched_at DESC, crawl_id DESC, feed DESC, page DESC) AS rn
    FROM (SELECT crawl_id, feed, page, fetched_at, unnest(data) AS r
          FROM game_pages WHERE data IS NOT NULL AND meta IS NOT NULL)
  ) WHERE rn = 1 AND status = 'Final' AND season IS NOT NULL AND home_id <> visitor_id
      AND margin IS NOT NULL
),
sides AS (
  SELECT season, home_id AS team_id, visitor_id AS opponent_id, margin FROM games
  UNION ALL
  SELECT season, visitor_id, home_id, -margin FROM games
),
teams AS (
  SELECT season, team_id, count(*) AS games, avg(margin) AS avg_margin FROM sides GROUP BY ALL
),
rounds AS (
  SELECT 0 AS round, season, team_id, CAST(0 AS DOUBLE) AS rating FROM teams
  UNION ALL
  SELECT own.round + 1, own.season, own.team_id,
         any_value(own.rating) / 2 + avg(s.margin + other.rating) / 2
  FROM rounds own
  JOIN sides s ON s.season = own.season AND s.team_id = own.team_id
  JOIN rounds other ON other.season = s.season AND other.team_id = s.opponent_id
  WHERE own.round < 20
  GROUP BY own.round, own.season, own.team_id
)
SELECT season, team_id, games, avg_margin, rating
FROM teams JOIN rounds USING (season, team_id) WHERE round = 20
