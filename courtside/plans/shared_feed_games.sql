-- Games listed in two or more team feeds.
SELECT game_id, CAST(count(*) AS INTEGER) AS feeds,
       list_sort(list(CAST(regexp_extract(feed, 'team_ids\[\]=([0-9]+)', 1) AS BIGINT))) AS team_ids
FROM (SELECT DISTINCT feed, r.id AS game_id
      FROM (SELECT feed, unnest(data) AS r FROM game_pages
            WHERE data IS NOT NULL AND meta IS NOT NULL
              AND regexp_full_match(feed, 'seasons\[\]=[0-9]+&team_ids\[\]=[0-9]+')))
GROUP BY game_id HAVING count(*) >= 2
