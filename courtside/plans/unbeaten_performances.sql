WITH versions AS (
  SELECT r.id AS stat_id, r.game.season AS season, r.game.id AS game_id, r.player.id AS player_id,
         r.pts AS pts, r.reb AS reb, r.ast AS ast,
         row_number() OVER (PARTITION BY r.id
                            ORDER BY fetched_at DESC, crawl_id DESC, feed DESC, page DESC) AS rn
  FROM (SELECT crawl_id, feed, page, fetched_at, unnest(data) AS r
        FROM stat_pages WHERE data IS NOT NULL AND meta IS NOT NULL)
),
lines AS (
  SELECT * EXCLUDE rn FROM versions
  WHERE rn = 1 AND season IS NOT NULL AND pts IS NOT NULL AND reb IS NOT NULL AND ast IS NOT NULL
)
SELECT * FROM lines a
WHERE NOT EXISTS (
  SELECT 1 FROM lines b
  WHERE b.season = a.season AND b.pts >= a.pts AND b.reb >= a.reb AND b.ast >= a.ast
    AND (b.pts > a.pts OR b.reb > a.reb OR b.ast > a.ast))
