-- Per game side: summed points against points rebuilt from made shots, where they differ.
SELECT gameId, teamTricode,
       CAST(sum(points) AS BIGINT) AS points,
       CAST(2 * sum(coalesce(fieldGoalsMade, 0)) + sum(coalesce(threePointersMade, 0))
            + sum(coalesce(freeThrowsMade, 0)) AS BIGINT) AS rebuilt,
       CAST(count(*) FILTER (WHERE points IS NULL) AS BIGINT) AS null_points
FROM box_scores
WHERE gameId IS NOT NULL AND teamTricode IS NOT NULL
GROUP BY gameId, teamTricode
HAVING sum(points) IS DISTINCT FROM
       2 * sum(coalesce(fieldGoalsMade, 0)) + sum(coalesce(threePointersMade, 0)) + sum(coalesce(freeThrowsMade, 0))
