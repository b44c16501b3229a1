WITH versions AS (
    SELECT DISTINCT id, updated_at, date, season, status, period, postseason, home_team, away_team, home_score, away_score
    FROM extra_games
    WHERE id IS NOT NULL AND updated_at IS NOT NULL
),
told AS (
    SELECT *,
        row(date, season, status, period, postseason, home_team, away_team, home_score, away_score)::VARCHAR AS state,
        lag(row(date, season, status, period, postseason, home_team, away_team, home_score, away_score)::VARCHAR)
            OVER (PARTITION BY id ORDER BY updated_at) AS previous
    FROM versions
)
SELECT id, row_number() OVER in_time AS state_no, updated_at AS valid_from, lead(updated_at) OVER in_time AS valid_to,
    date, season, status, period, postseason, home_team, away_team, home_score, away_score
FROM told
WHERE state IS DISTINCT FROM previous
WINDOW in_time AS (PARTITION BY id ORDER BY updated_at)
