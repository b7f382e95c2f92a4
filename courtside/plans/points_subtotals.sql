WITH lines AS (
  SELECT r.game.season AS season, r.team.id AS team_id, r.player.id AS player_id, r.pts AS pts,
         row_number() OVER (PARTITION BY r.id
                            ORDER BY fetched_at DESC, crawl_id DESC, feed DESC, page DESC) AS rn
  FROM (SELECT crawl_id, feed, page, fetched_at, unnest(data) AS r
        FROM stat_pages WHERE data IS NOT NULL AND meta IS NOT NULL)
),
current AS (SELECT * FROM lines WHERE rn = 1)
SELECT 'player' AS level, season, team_id, player_id, count(*) AS lines, coalesce(sum(pts), 0)::BIGINT AS points
FROM current GROUP BY season, team_id, player_id
UNION ALL
SELECT 'team', season, team_id, NULL, count(*), coalesce(sum(pts), 0)::BIGINT FROM current GROUP BY season, team_id
UNION ALL
SELECT 'season', season, NULL, NULL, count(*), coalesce(sum(pts), 0)::BIGINT FROM current GROUP BY season
UNION ALL
SELECT 'total', NULL, NULL, NULL, count(*), coalesce(sum(pts), 0)::BIGINT FROM current HAVING count(*) > 0
