WITH elements AS (
  SELECT unnest(data) AS d, fetched_at, crawl_id, feed, page
  FROM stat_pages WHERE data IS NOT NULL AND meta IS NOT NULL
), line AS (
  SELECT d FROM elements
  QUALIFY row_number() OVER (PARTITION BY d.id ORDER BY fetched_at DESC, crawl_id DESC, feed DESC, page DESC) = 1
), side AS (
  SELECT d.game.id AS game_id, d.game.season AS season, d.team.id AS team_id,
    sum(coalesce(d.fgm, 0)) AS fgm, sum(coalesce(d.fg3m, 0)) AS fg3m, sum(coalesce(d.fga, 0)) AS fga,
    sum(coalesce(d.fta, 0)) AS fta, sum(coalesce(d.ftm, 0)) AS ftm, sum(coalesce(d.turnover, 0)) AS tov,
    sum(coalesce(d.oreb, 0)) AS oreb, sum(coalesce(d.dreb, 0)) AS dreb
  FROM line
  WHERE d.game.id IS NOT NULL AND d.game.season IS NOT NULL AND d.team.id IS NOT NULL
  GROUP BY ALL
), counted AS (
  SELECT *, count(*) OVER (PARTITION BY game_id, season) AS teams FROM side
), total AS (
  SELECT a.team_id, a.season, count(*) AS games,
    sum(a.fgm)::DOUBLE AS fgm, sum(a.fg3m)::DOUBLE AS fg3m, sum(a.fga)::DOUBLE AS fga, sum(a.fta)::DOUBLE AS fta,
    sum(a.ftm)::DOUBLE AS ftm, sum(a.tov)::DOUBLE AS tov, sum(a.oreb)::DOUBLE AS oreb, sum(a.dreb)::DOUBLE AS dreb,
    sum(b.fgm)::DOUBLE AS fgm2, sum(b.fg3m)::DOUBLE AS fg3m2, sum(b.fga)::DOUBLE AS fga2, sum(b.fta)::DOUBLE AS fta2,
    sum(b.ftm)::DOUBLE AS ftm2, sum(b.tov)::DOUBLE AS tov2, sum(b.oreb)::DOUBLE AS oreb2, sum(b.dreb)::DOUBLE AS dreb2
  FROM counted a JOIN counted b
    ON a.game_id = b.game_id AND a.season = b.season AND a.team_id <> b.team_id
  WHERE a.teams = 2
  GROUP BY a.team_id, a.season
)
SELECT team_id, season, games,
  (fgm + 0.5 * fg3m) / nullif(fga, 0), tov / nullif(fga + 0.44 * fta + tov, 0),
  oreb / nullif(oreb + dreb2, 0), ftm / nullif(fga, 0),
  (fgm2 + 0.5 * fg3m2) / nullif(fga2, 0), tov2 / nullif(fga2 + 0.44 * fta2 + tov2, 0),
  oreb2 / nullif(oreb2 + dreb, 0), ftm2 / nullif(fga2, 0)
FROM total
