-- Latest attributes and distinct games of every team seen as a side.
SELECT team_id, t.abbreviation, t.city, t.conference, t.division, t.full_name, t.name, games
FROM (
  SELECT s.team.id AS team_id,
         arg_max(s.team, ROW(fetched_at, crawl_id, feed, page, pos, side_rank)) AS t,
         count(DISTINCT game_id) AS games
  FROM (
    SELECT fetched_at, crawl_id, feed, page, pos, r.id AS game_id, 0 AS side_rank, r.home_team AS team
    FROM (SELECT *, unnest(data) AS r, generate_subscripts(data, 1) AS pos FROM game_pages
          WHERE data IS NOT NULL AND meta IS NOT NULL)
    UNION ALL
    SELECT fetched_at, crawl_id, feed, page, pos, r.id, 1, r.visitor_team
    FROM (SELECT *, unnest(data) AS r, generate_subscripts(data, 1) AS pos FROM game_pages
          WHERE data IS NOT NULL AND meta IS NOT NULL)
  ) s GROUP BY s.team.id
)
