-- Latest attributes and distinct lines of every player.
SELECT player_id, a.first_name, a.last_name, a."position",
       a.height_feet * 12 + a.height_inches AS height_inches, a.weight_pounds, a.team_id, lines
FROM (SELECT r.player.id AS player_id,
             arg_max(r.player, ROW(fetched_at, crawl_id, feed, page, r.id)) AS a,
             count(DISTINCT r.id) AS lines
      FROM (SELECT fetched_at, crawl_id, feed, page, unnest(data) AS r FROM stat_pages
            WHERE data IS NOT NULL AND meta IS NOT NULL)
      GROUP BY r.player.id)
