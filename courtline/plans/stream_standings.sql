-- The league table per season, from the newest version of every feed game.
WITH newest AS (
    SELECT * FROM extra_games WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST) = 1
), games AS (
    SELECT * FROM newest
    WHERE status = 'Final' AND postseason IS DISTINCT FROM TRUE AND season IS NOT NULL
      AND home_score BETWEEN 0 AND 200 AND away_score BETWEEN 0 AND 200 AND home_score + away_score > 0
), sides AS (
    SELECT season, home_team AS raw, home_score - away_score AS margin FROM games
    UNION ALL SELECT season, away_team, away_score - home_score FROM games
), names AS (SELECT lower(alias) AS k, min(canonical) AS canonical FROM team_aliases GROUP BY 1),
teams AS (
    SELECT season, coalesce(canonical, regexp_replace(raw, '^\s+|\s+$', '', 'g')) AS team, count(*) AS games,
           count(*) FILTER (margin > 0) AS wins, count(*) FILTER (margin < 0) AS losses, sum(margin)::BIGINT AS points_diff
    FROM sides LEFT JOIN names ON k = lower(regexp_replace(raw, '^\s+|\s+$', '', 'g'))
    GROUP BY 1, 2
), conferences AS (SELECT full_name, arg_min(conference, team_id) AS conference FROM franchises GROUP BY 1)
SELECT season, team, conference, games, wins, losses, points_diff,
       rank() OVER (PARTITION BY season, conference ORDER BY wins::DOUBLE / games DESC) AS conference_rank
FROM teams JOIN conferences ON full_name = team
