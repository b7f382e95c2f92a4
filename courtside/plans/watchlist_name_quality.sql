-- Watchlist names matching no known team, with a case or spacing suggestion.
WITH known AS (
  SELECT DISTINCT known FROM (
    SELECT unnest([r.home_team.full_name, r.visitor_team.full_name]) AS known
    FROM (SELECT unnest(data) AS r FROM game_pages WHERE data IS NOT NULL))
  WHERE known IS NOT NULL
)
SELECT n.team_name, n.lists, s.suggestion
FROM (SELECT team_name, count(DISTINCT watchlist_id) AS lists FROM watchlists
      WHERE team_name IS NOT NULL GROUP BY 1) n
LEFT JOIN (SELECT lower(regexp_replace(trim(known), ' +', ' ', 'g')) AS form, min(known) AS suggestion
           FROM known GROUP BY 1 HAVING count(*) = 1) s
  ON s.form = lower(regexp_replace(trim(n.team_name), ' +', ' ', 'g'))
WHERE n.team_name NOT IN (SELECT known FROM known)
