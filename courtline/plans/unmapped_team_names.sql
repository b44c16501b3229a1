-- Team spellings the alias dictionary does not know, per source column, with row counts.
WITH v AS (
    SELECT 'extra_games.home_team' AS source, home_team AS raw FROM extra_games
    UNION ALL SELECT 'extra_games.away_team', away_team FROM extra_games
    UNION ALL SELECT 'team_stats.team', team FROM team_stats
    UNION ALL SELECT 'rest_stats.team_name', team_name FROM rest_stats
    UNION ALL SELECT 'schedule_rest.teams', teams FROM schedule_rest
)
SELECT source, regexp_replace(raw, '^\s+|\s+$', '', 'g') AS name, CAST(count(*) AS BIGINT) AS n
FROM v
WHERE raw IS NOT NULL
  AND lower(regexp_replace(raw, '^\s+|\s+$', '', 'g')) NOT IN (SELECT lower(alias) FROM team_aliases)
GROUP BY 1, 2
