-- Every distinct raw team spelling of the feed and team tables with its canonical name.
WITH raw AS (
    SELECT DISTINCT raw FROM (
        SELECT home_team AS raw FROM extra_games UNION ALL SELECT away_team FROM extra_games
        UNION ALL SELECT team FROM team_stats UNION ALL SELECT team_name FROM rest_stats
        UNION ALL SELECT teams FROM schedule_rest
    ) WHERE raw IS NOT NULL
), lk AS (SELECT lower(alias) AS k, min(canonical) AS canonical FROM team_aliases GROUP BY 1)
SELECT raw, coalesce(lk.canonical, regexp_replace(raw, '^\s+|\s+$', '', 'g')) AS canonical
FROM raw LEFT JOIN lk ON lk.k = lower(regexp_replace(raw, '^\s+|\s+$', '', 'g'))
