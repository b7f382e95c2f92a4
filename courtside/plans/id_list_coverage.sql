-- Whether each listed id has a landed game and how many landed lines.
WITH parsed AS (
  SELECT list_name, line_no,
         CASE WHEN t = '' THEN 'blank'
              WHEN regexp_full_match(t, '[0-9]{1,19}') AND (length(t) < 19 OR t <= '9223372036854775807') THEN 'ok'
              ELSE 'invalid' END AS status, t
  FROM (SELECT list_name, line_no,
               regexp_replace(regexp_replace(line, '^' || chr(65279), ''), '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS t
        FROM id_lists)
), ids AS (
  SELECT CAST(t AS BIGINT) AS game_id, count(*) AS requests FROM parsed WHERE status = 'ok' GROUP BY 1
)
SELECT i.game_id, i.requests,
       EXISTS (SELECT 1 FROM (SELECT unnest(data).id AS id FROM game_pages
                              WHERE data IS NOT NULL AND meta IS NOT NULL) g WHERE g.id = i.game_id) AS has_game,
       (SELECT count(DISTINCT s.stat_id) FROM (SELECT unnest(data).id AS stat_id, unnest(data).game.id AS gid
                                              FROM stat_pages WHERE data IS NOT NULL AND meta IS NOT NULL) s
        WHERE s.gid = i.game_id) AS lines
FROM ids i
