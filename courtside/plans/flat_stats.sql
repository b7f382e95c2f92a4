-- Every landed box-score line occurrence: game, team, player, name, points.
SELECT r.game.id AS game_id, r.team.id AS team_id, r.player.id AS player_id,
       r.player.first_name || ' ' || r.player.last_name AS player_name,
       CAST(r.pts AS INTEGER) AS points
FROM (SELECT unnest(data) AS r FROM stat_pages WHERE data IS NOT NULL)
