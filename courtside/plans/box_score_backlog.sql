WITH games AS (
  SELECT d.id AS game_id, d.season AS season, d.status AS status
  FROM (SELECT unnest(data) AS d, fetched_at, crawl_id, feed, page FROM game_pages
        WHERE data IS NOT NULL AND meta IS NOT NULL)
  QUALIFY row_number() OVER (PARTITION BY d.id ORDER BY fetched_at DESC, crawl_id DESC, feed DESC, page DESC) = 1
), lines AS (
  SELECT d.game.id AS game_id, count(DISTINCT d.id) AS lines
  FROM (SELECT unnest(data) AS d FROM stat_pages WHERE data IS NOT NULL AND meta IS NOT NULL)
  GROUP BY 1
), announced AS (
  SELECT try_cast(regexp_extract(feed, '^seasons\[\]=[0-9]+&game_ids\[\]=([0-9]+)$', 1) AS BIGINT) AS game_id,
    meta.total_count AS expected_lines
  FROM stat_pages WHERE data IS NOT NULL AND meta IS NOT NULL
    AND regexp_matches(feed, '^seasons\[\]=[0-9]+&game_ids\[\]=[0-9]+$')
  QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY fetched_at DESC, crawl_id DESC, feed DESC, page DESC) = 1
)
SELECT g.game_id, g.season, coalesce(l.lines, 0), a.expected_lines,
  coalesce('seasons[]=' || g.season || '&', '') || 'game_ids[]=' || g.game_id
FROM games g LEFT JOIN lines l USING (game_id) LEFT JOIN announced a USING (game_id)
WHERE g.status = 'Final' AND (coalesce(l.lines, 0) = 0 OR l.lines < a.expected_lines)
