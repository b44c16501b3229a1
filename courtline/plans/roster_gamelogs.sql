-- Every rostered player's 2025-26 log, stamped with the roster's team and its code.
SELECT l.*, r.TEAM_ID, f.abbreviation AS team_abbr
FROM player_gamelogs l
JOIN rosters r ON r.PLAYER_ID = l.PLAYER_ID AND r.season = l.season
LEFT JOIN franchises f ON f.team_id = r.TEAM_ID
WHERE l.season = '2025-26' AND r.TEAM_ID IN (SELECT team_id FROM franchises)
