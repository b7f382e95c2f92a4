WITH listed AS (
  SELECT DISTINCT unnest(data).id AS game_id FROM game_pages
  WHERE data IS NOT NULL AND meta IS NOT NULL AND feed IN (
    'seasons[]=2021&team_ids[]=1', 'seasons[]=2021&team_ids[]=13',
    'seasons[]=2021&team_ids[]=17', 'seasons[]=2021&team_ids[]=24')
), line AS (
  SELECT d FROM (
    SELECT unnest(data) AS d, fetched_at, crawl_id, feed, page
    FROM stat_pages WHERE data IS NOT NULL AND meta IS NOT NULL)
  QUALIFY row_number() OVER (PARTITION BY d.id ORDER BY fetched_at DESC, crawl_id DESC, feed DESC, page DESC) = 1
)
SELECT d.id, d.game.id, d.team.id, d.player.id, d.player.first_name || ' ' || d.player.last_name, d.pts
FROM line WHERE d.game.id IN (SELECT game_id FROM listed)
