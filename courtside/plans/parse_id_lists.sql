-- Every id-list line as a typed game id with its status.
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
SELECT list_name, line_no, CASE WHEN status = 'ok' THEN CAST(t AS BIGINT) END AS game_id, status
FROM parsed
