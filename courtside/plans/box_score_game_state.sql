WITH states AS (
  SELECT r.id AS game_id, fetched_at, crawl_id, feed, page, r.status AS status,
         r.home_team_score AS home, r.visitor_team_score AS visitor
  FROM (SELECT crawl_id, feed, page, fetched_at, unnest(data) AS r
        FROM game_pages WHERE data IS NOT NULL AND meta IS NOT NULL)
),
lines AS (
  SELECT DISTINCT r.id AS stat_id, r.game.id AS game_id, crawl_id, feed, page, fetched_at
  FROM (SELECT crawl_id, feed, page, fetched_at, unnest(data) AS r
        FROM stat_pages WHERE data IS NOT NULL AND meta IS NOT NULL)
),
matched AS (
  SELECT l.*, s.status, s.home, s.visitor, s.fetched_at AS state_fetched_at,
         row_number() OVER (PARTITION BY l.stat_id, l.game_id, l.crawl_id, l.feed, l.page, l.fetched_at
                            ORDER BY s.fetched_at DESC NULLS LAST, s.crawl_id DESC, s.feed DESC, s.page DESC) AS rn
  FROM lines l LEFT JOIN states s ON s.game_id = l.game_id AND s.fetched_at <= l.fetched_at
)
SELECT stat_id, game_id, crawl_id, feed, page, fetched_at, status AS game_status, home AS home_team_score,
       visitor AS visitor_team_score, state_fetched_at
FROM matched WHERE rn = 1
