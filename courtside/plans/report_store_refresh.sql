-- The report of all landings, each row compared with the report of those before June 2024.
WITH game AS (
  SELECT unnest(data) AS g, fetched_at, crawl_id, feed, page FROM game_pages
  WHERE data IS NOT NULL AND meta IS NOT NULL
), line AS (
  SELECT unnest(data) AS l, fetched_at, crawl_id, feed, page FROM stat_pages
  WHERE data IS NOT NULL AND meta IS NOT NULL
), upto AS (
  SELECT unnest(['2024-06-01 00:00:00', '9999-01-01 00:00:00'])::TIMESTAMP AS t
), report AS (
  SELECT t, l.id AS stat_id,
         ROW(l.game.id, g.season, g.home_team.full_name, g.home_team_score, g.visitor_team.full_name,
             g.visitor_team_score, l.team.id, l.player.first_name || ' ' || l.player.last_name,
             l.pts, l.reb, l.ast, l.stl) AS r
  FROM (SELECT t, l FROM line JOIN upto ON fetched_at::TIMESTAMP < t
        QUALIFY row_number() OVER (PARTITION BY t, l.id
                ORDER BY fetched_at DESC, crawl_id DESC, feed DESC, page DESC) = 1)
  JOIN (SELECT t, g FROM game JOIN upto ON fetched_at::TIMESTAMP < t
        QUALIFY row_number() OVER (PARTITION BY t, g.id
                ORDER BY fetched_at DESC, crawl_id DESC, feed DESC, page DESC) = 1)
    USING (t) WHERE l.game.id = g.id
)
SELECT a.stat_id, a.r[1], a.r[2], a.r[3], a.r[4], a.r[5], a.r[6], a.r[7], a.r[8], a.r[9], a.r[10], a.r[11], a.r[12],
       CASE WHEN b.t IS NULL THEN 'new' WHEN a.r IS NOT DISTINCT FROM b.r THEN 'same' ELSE 'changed' END
FROM (FROM report WHERE t > '2025-01-01') a
LEFT JOIN (FROM report WHERE t < '2025-01-01') b ON a.stat_id IS NOT DISTINCT FROM b.stat_id
