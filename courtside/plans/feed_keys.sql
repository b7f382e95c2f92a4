-- Every distinct feed split into its season, team and game keys.
SELECT feed,
       TRY_CAST(nullif(regexp_extract(feed, '(?:^|&)seasons\[\]=([^&]*)', 1), '') AS BIGINT) AS season,
       TRY_CAST(nullif(regexp_extract(feed, '(?:^|&)team_ids\[\]=([^&]*)', 1), '') AS BIGINT) AS team_id,
       TRY_CAST(nullif(regexp_extract(feed, '(?:^|&)game_ids\[\]=([^&]*)', 1), '') AS BIGINT) AS game_id,
       CAST(len(list_filter(string_split(feed, '&'), lambda p: p <> '')) AS INTEGER) AS parts
FROM (SELECT feed FROM game_pages UNION SELECT feed FROM stat_pages)
