-- Finished games and their points per day of the feed's updates, by each game's newest version of that day.
WITH versions AS (
    SELECT *, CAST(updated_at AS DATE) AS day,
           row_number() OVER (PARTITION BY id, CAST(updated_at AS DATE) ORDER BY updated_at DESC) AS age
    FROM extra_games
)
SELECT day, count(*) AS n_games, sum(home_score + away_score)::BIGINT AS points
FROM versions
WHERE age = 1 AND status = 'Final' AND home_score BETWEEN 0 AND 200 AND away_score BETWEEN 0 AND 200 AND home_score + away_score > 0
GROUP BY day
