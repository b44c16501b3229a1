-- Players listed more than once in one game, and how many distinct rows their copies form.
SELECT gameId, personId, CAST(sum(n) AS BIGINT) AS n_rows, CAST(count(*) AS BIGINT) AS n_distinct
FROM (SELECT *, count(*) AS n FROM box_scores
      WHERE gameId IS NOT NULL AND personId IS NOT NULL
      GROUP BY ALL) t
GROUP BY gameId, personId
HAVING sum(n) > 1
