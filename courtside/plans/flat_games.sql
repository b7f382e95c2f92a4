-- Every landed game record occurrence as a seven-column row.
SELECT r.id AS game_id, r.home_team.full_name AS home_team_name, r.home_team.id AS home_team_id,
       r.home_team_score AS home_team_score, r.visitor_team.full_name AS visitor_team_name,
       r.visitor_team.id AS visitor_team_id, r.visitor_team_score AS visitor_team_score
FROM (SELECT unnest(data) AS r FROM game_pages WHERE data IS NOT NULL)
