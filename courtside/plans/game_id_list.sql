-- Game ids of the selected team feeds, once per feed and game.
SELECT DISTINCT feed, r.id AS game_id
FROM (SELECT feed, unnest(data) AS r FROM game_pages
      WHERE data IS NOT NULL AND meta IS NOT NULL
        AND feed IN ('seasons[]=2021&team_ids[]=1', 'seasons[]=2021&team_ids[]=13',
                     'seasons[]=2021&team_ids[]=17', 'seasons[]=2021&team_ids[]=24'))
